-- Per load from its latest response: records, errors, duplicates, time, start and shortened source.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM loader_polls WHERE load_id IS NOT NULL AND json_valid(payload)),
     o AS (SELECT load_id, observed_at, seq, json_extract(payload, '$.payload.overallStatus') AS os FROM p
           WHERE json_type(payload::JSON, '$.payload.overallStatus') = 'OBJECT'),
     latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY observed_at DESC, seq DESC) AS rn FROM o) WHERE rn = 1),
     f AS (SELECT load_id,
                  json_extract_string(os, '$.status') AS status,
                  TRY_CAST(json_extract(os, '$.totalRecords') AS BIGINT) AS total,
                  TRY_CAST(json_extract(os, '$.parsingErrors') AS BIGINT) AS perr,
                  TRY_CAST(json_extract(os, '$.insertErrors') AS BIGINT) AS ierr,
                  TRY_CAST(json_extract(os, '$.totalDuplicates') AS BIGINT) AS dups,
                  TRY_CAST(json_extract(os, '$.totalTimeSpent') AS BIGINT) AS spent,
                  CASE WHEN json_type(os, '$.startTime') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       THEN CASE WHEN TRY_CAST(json_extract(os, '$.startTime') AS BIGINT) <> 0 THEN to_timestamp(TRY_CAST(json_extract(os, '$.startTime') AS BIGINT)) END
                       WHEN json_type(os, '$.startTime') = 'VARCHAR'
                       THEN coalesce(CASE WHEN TRY_CAST(json_extract_string(os, '$.startTime') AS BIGINT) <> 0
                                          THEN to_timestamp(TRY_CAST(json_extract_string(os, '$.startTime') AS BIGINT)) END,
                                     TRY_CAST(json_extract_string(os, '$.startTime') AS TIMESTAMPTZ)) END AS started_at,
                  json_extract_string(os, '$.fullUri') AS full_uri
           FROM latest)
SELECT load_id,
       coalesce(status, 'UNKNOWN') AS status,
       coalesce(total, 0) AS records,
       coalesce(perr, 0) + coalesce(ierr, 0) AS errors,
       coalesce(dups, 0) AS duplicates,
       coalesce(spent, 0) AS time_spent,
       coalesce(strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'Not started') AS started,
       CASE WHEN full_uri IS NULL THEN 'N/A'
            WHEN length(full_uri) > 60 AND regexp_matches(full_uri, '^s3://([^/]+)/(.{40,})$')
            THEN 's3://' || regexp_extract(full_uri, '^s3://([^/]+)/', 1) || '/...' || right(full_uri, 20)
            ELSE full_uri END AS source
FROM f
