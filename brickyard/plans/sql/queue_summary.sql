-- Counters of the latest queue-status poll that has them; threshold 60 for a full queue.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM loader_polls WHERE load_id IS NULL AND json_valid(payload)),
     q AS (SELECT poll_id, observed_at, payload::JSON AS v FROM p
           WHERE json_type(payload::JSON, '$.payload.overallStatus') = 'OBJECT'),
     c AS (SELECT poll_id, observed_at,
                  coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.fullQueueSize') AS BIGINT), 0) AS total,
                  coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.runningJobs') AS BIGINT), 0) AS running,
                  coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.queuedJobs') AS BIGINT), 0) AS queued,
                  coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.succeededJobs') AS BIGINT), 0) AS succeeded,
                  coalesce(TRY_CAST(json_extract(v, '$.payload.overallStatus.failedJobs') AS BIGINT), 0) AS failed
           FROM q)
SELECT observed_at, total, running, queued, succeeded, failed, queued >= 60 AS is_full
FROM c ORDER BY observed_at DESC, poll_id DESC LIMIT 1
