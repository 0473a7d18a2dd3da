-- Head and ancestors of every branch, newest first.
WITH RECURSIVE heads AS (SELECT DISTINCT repo, branch, commit_id FROM repo_refs),
     edges AS (SELECT c.commit_id AS child, p.parent FROM repo_commits c, unnest(c.parents) AS p(parent)
               WHERE p.parent IN (SELECT commit_id FROM repo_commits)),
     anc(repo, branch, commit_id) AS (
       SELECT h.repo, h.branch, h.commit_id FROM heads h WHERE h.commit_id IN (SELECT commit_id FROM repo_commits)
       UNION
       SELECT a.repo, a.branch, e.parent FROM anc a JOIN edges e ON e.child = a.commit_id)
SELECT a.repo, a.branch,
       (row_number() OVER (PARTITION BY a.repo, a.branch ORDER BY c.created_at DESC, c.commit_id ASC) - 1)::BIGINT AS pos,
       a.commit_id, c.created_at, c.message
FROM anc a JOIN repo_commits c USING (commit_id)
