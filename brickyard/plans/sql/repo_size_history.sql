-- Objects, bytes and distinct checksums of every commit's snapshot.
WITH snap AS (SELECT DISTINCT ON (commit_id, path) * FROM snapshot_entries),
     per AS (SELECT commit_id, count(*) AS objects, sum(size) AS bytes, count(DISTINCT checksum) AS distinct_checksums
             FROM snap GROUP BY commit_id)
SELECT c.commit_id, c.repo, c.created_at,
       coalesce(p.objects, 0)::BIGINT AS objects,
       coalesce(p.bytes, 0)::BIGINT AS bytes,
       coalesce(p.distinct_checksums, 0)::BIGINT AS distinct_checksums
FROM repo_commits c LEFT JOIN per p USING (commit_id)
