-- Objects and bytes of each main head, overall (prefix NULL) and per top-level prefix.
WITH snap AS (SELECT DISTINCT ON (commit_id, path) * FROM snapshot_entries),
     heads AS (SELECT DISTINCT repo, branch, commit_id FROM repo_refs),
     m AS (SELECT h.repo, s.path, s.size,
                  CASE WHEN strpos(s.path, '/') > 0 THEN split_part(s.path, '/', 1) || '/' ELSE '' END AS prefix
           FROM heads h JOIN snap s USING (commit_id) WHERE h.branch = 'main')
SELECT repo, prefix, count(*) AS objects, sum(size)::BIGINT AS bytes FROM m GROUP BY repo, prefix
UNION ALL
SELECT repo, NULL AS prefix, count(*) AS objects, sum(size)::BIGINT AS bytes FROM m GROUP BY repo
