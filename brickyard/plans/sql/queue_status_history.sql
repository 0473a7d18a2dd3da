-- Queue counters of every queue-status poll whose payload parses; missing counters are 0.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM loader_polls WHERE load_id IS NULL),
     j AS (SELECT poll_id, observed_at, payload::JSON AS v FROM p WHERE json_valid(payload)),
     o AS (SELECT poll_id, observed_at, v, json_type(v, '$.payload.overallStatus') = 'OBJECT' AS ok FROM j)
SELECT poll_id, observed_at,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.fullQueueSize') AS BIGINT), 0) END AS total_jobs,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.runningJobs') AS BIGINT), 0) END AS running_jobs,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.queuedJobs') AS BIGINT), 0) END AS queued_jobs,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.succeededJobs') AS BIGINT), 0) END AS succeeded_jobs,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.failedJobs') AS BIGINT), 0) END AS failed_jobs,
       coalesce(json_extract_string(v, '$.payload.loadIds[*]'), []::VARCHAR[]) AS recent_loads
FROM o
