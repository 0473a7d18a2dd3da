-- Three-way merge of dev (source) into main (dest) from their merge base, per repository.
WITH RECURSIVE heads AS (SELECT DISTINCT repo, branch, commit_id FROM repo_refs WHERE branch IN ('main', 'dev')),
     repos AS (SELECT repo FROM heads WHERE branch = 'main' INTERSECT SELECT repo FROM heads WHERE branch = 'dev'),
     edges AS (SELECT c.commit_id AS child, p.parent FROM repo_commits c, unnest(c.parents) AS p(parent)
               WHERE p.parent IN (SELECT commit_id FROM repo_commits)),
     anc(repo, branch, commit_id) AS (
       SELECT h.repo, h.branch, h.commit_id FROM heads h WHERE h.commit_id IN (SELECT commit_id FROM repo_commits)
       UNION
       SELECT a.repo, a.branch, e.parent FROM anc a JOIN edges e ON e.child = a.commit_id),
     common AS (SELECT repo, commit_id FROM anc GROUP BY repo, commit_id HAVING count(DISTINCT branch) = 2),
     dominated AS (SELECT DISTINCT c.repo, e.parent AS commit_id FROM common c JOIN edges e ON e.child = c.commit_id),
     cand AS (SELECT * FROM common EXCEPT SELECT * FROM dominated),
     base AS (SELECT repo, commit_id FROM (
                SELECT cand.repo, cand.commit_id, row_number() OVER (PARTITION BY cand.repo ORDER BY c.created_at DESC, cand.commit_id) AS rn
                FROM cand JOIN repo_commits c USING (commit_id)) WHERE rn = 1),
     snap AS (SELECT DISTINCT ON (commit_id, path) commit_id, path, size, checksum FROM snapshot_entries),
     b AS (SELECT base.repo, s.path, s.checksum FROM base JOIN snap s USING (commit_id)),
     src AS (SELECT h.repo, s.path, s.size, s.checksum FROM heads h JOIN snap s USING (commit_id) WHERE h.branch = 'dev' AND h.repo IN (SELECT repo FROM repos)),
     dst AS (SELECT h.repo, s.path, s.size, s.checksum FROM heads h JOIN snap s USING (commit_id) WHERE h.branch = 'main' AND h.repo IN (SELECT repo FROM repos)),
     paths AS (SELECT repo, path FROM b UNION SELECT repo, path FROM src UNION SELECT repo, path FROM dst),
     j AS (SELECT p.repo, p.path,
                  b.path IS NOT NULL AS b_has, b.checksum AS b_ck,
                  src.path IS NOT NULL AS s_has, src.checksum AS s_ck, src.size AS s_size,
                  dst.path IS NOT NULL AS d_has, dst.checksum AS d_ck, dst.size AS d_size
           FROM paths p
           LEFT JOIN b ON b.repo = p.repo AND b.path = p.path
           LEFT JOIN src ON src.repo = p.repo AND src.path = p.path
           LEFT JOIN dst ON dst.repo = p.repo AND dst.path = p.path),
     o AS (SELECT *,
                  CASE WHEN (NOT s_has AND NOT d_has) OR (s_has AND d_has AND s_ck IS NOT DISTINCT FROM d_ck) THEN 'same'
                       WHEN (NOT s_has AND NOT b_has) OR (s_has AND b_has AND s_ck IS NOT DISTINCT FROM b_ck) THEN 'dest'
                       WHEN (NOT d_has AND NOT b_has) OR (d_has AND b_has AND d_ck IS NOT DISTINCT FROM b_ck) THEN 'source'
                       ELSE 'conflict' END AS outcome
           FROM j)
SELECT repo, path, outcome,
       CASE WHEN outcome = 'source' THEN s_ck WHEN outcome IN ('dest', 'same') THEN d_ck END AS checksum,
       CASE WHEN outcome = 'source' THEN s_size WHEN outcome IN ('dest', 'same') THEN d_size END AS size
FROM o
