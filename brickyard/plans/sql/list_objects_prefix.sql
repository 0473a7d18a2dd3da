-- Listing of each main head under 'brick/' with '/' as delimiter, no paging.
WITH snap AS (SELECT DISTINCT ON (commit_id, path) * FROM snapshot_entries),
     heads AS (SELECT DISTINCT repo, branch, commit_id FROM repo_refs),
     m AS (SELECT h.repo, s.path, s.size, s.checksum, substr(s.path, length('brick/') + 1) AS rest
           FROM heads h JOIN snap s USING (commit_id)
           WHERE h.branch = 'main' AND starts_with(s.path, 'brick/'))
SELECT DISTINCT repo,
       CASE WHEN strpos(rest, '/') > 0 THEN 'brick/' || split_part(rest, '/', 1) || '/' ELSE path END AS name,
       CASE WHEN strpos(rest, '/') > 0 THEN 'common_prefix' ELSE 'object' END AS kind,
       CASE WHEN strpos(rest, '/') > 0 THEN NULL ELSE size END AS size,
       CASE WHEN strpos(rest, '/') > 0 THEN NULL ELSE checksum END AS checksum
FROM m
