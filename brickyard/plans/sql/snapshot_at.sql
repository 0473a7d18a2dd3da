-- Objects at every branch head with their versioned address.
WITH snap AS (SELECT DISTINCT ON (commit_id, path) * FROM snapshot_entries),
     heads AS (SELECT DISTINCT repo, branch, commit_id FROM repo_refs)
SELECT h.repo, h.branch, s.path, s.size, s.checksum,
       'lakefs://' || h.repo || '/' || h.branch || '/' || s.path AS address
FROM heads h JOIN snap s ON s.commit_id = h.commit_id
