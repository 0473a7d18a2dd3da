-- Best common ancestor of the main and dev heads of each repository.
WITH RECURSIVE heads AS (SELECT DISTINCT repo, branch, commit_id FROM repo_refs WHERE branch IN ('main', 'dev')),
     edges AS (SELECT c.commit_id AS child, p.parent FROM repo_commits c, unnest(c.parents) AS p(parent)
               WHERE p.parent IN (SELECT commit_id FROM repo_commits)),
     anc(repo, branch, commit_id) AS (
       SELECT h.repo, h.branch, h.commit_id FROM heads h WHERE h.commit_id IN (SELECT commit_id FROM repo_commits)
       UNION
       SELECT a.repo, a.branch, e.parent FROM anc a JOIN edges e ON e.child = a.commit_id),
     common AS (SELECT repo, commit_id FROM anc GROUP BY repo, commit_id HAVING count(DISTINCT branch) = 2),
     dominated AS (SELECT DISTINCT c.repo, e.parent AS commit_id FROM common c JOIN edges e ON e.child = c.commit_id),
     cand AS (SELECT * FROM common EXCEPT SELECT * FROM dominated)
SELECT repo, commit_id FROM (
  SELECT cand.repo, cand.commit_id, row_number() OVER (PARTITION BY cand.repo ORDER BY c.created_at DESC, cand.commit_id ASC) AS rn
  FROM cand JOIN repo_commits c USING (commit_id)) WHERE rn = 1
