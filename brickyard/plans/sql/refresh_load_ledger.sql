-- Current job per key, with loader responses folded in (observed_at, seq) order.
WITH jobs AS (SELECT DISTINCT ON (load_id) * FROM load_jobs),
     latest AS (
       SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY source_uri, coalesce(graph_uri, 'default') ORDER BY added_seq DESC) AS rn FROM jobs)
       WHERE rn = 1),
     polls AS (SELECT DISTINCT ON (poll_id) * FROM loader_polls WHERE load_id IS NOT NULL AND json_valid(payload)),
     obs AS (
       SELECT load_id, observed_at, seq,
              (epoch_us(observed_at) // 1000000)::BIGINT AS t,
              json_extract_string(payload, '$.payload.overallStatus.status') AS status,
              TRY_CAST(json_extract(payload, '$.payload.overallStatus.totalRecords') AS BIGINT) AS total,
              TRY_CAST(json_extract(payload, '$.payload.overallStatus.loadedRecords') AS BIGINT) AS loaded,
              json_extract_string(payload, '$.payload.overallStatus.errorDetails') AS details,
              json_extract(payload, '$.payload.errors')::VARCHAR AS errs
       FROM polls WHERE json_type(payload::JSON, '$.payload.overallStatus') = 'OBJECT'),
     folded AS (
       SELECT load_id,
              arg_max(CASE status WHEN 'LOAD_IN_QUEUE' THEN 'queued' WHEN 'LOAD_IN_PROGRESS' THEN 'running'
                                  WHEN 'LOAD_COMPLETED' THEN 'completed' WHEN 'LOAD_FAILED' THEN 'failed' ELSE status END,
                      {'a': observed_at, 'b': seq}) FILTER (WHERE status IS NOT NULL) AS o_status,
              min(t) FILTER (WHERE status = 'LOAD_IN_PROGRESS') AS o_started,
              min(t) FILTER (WHERE status = 'LOAD_COMPLETED') AS o_completed,
              min(t) FILTER (WHERE status = 'LOAD_FAILED') AS o_failed,
              arg_max(details, {'a': observed_at, 'b': seq}) FILTER (WHERE status = 'LOAD_FAILED' AND details IS NOT NULL) AS o_details,
              arg_max(errs, {'a': observed_at, 'b': seq}) FILTER (WHERE status = 'LOAD_FAILED' AND errs IS NOT NULL) AS o_errors,
              arg_max(total, {'a': observed_at, 'b': seq}) FILTER (WHERE total IS NOT NULL) AS o_total,
              arg_max(loaded, {'a': observed_at, 'b': seq}) FILTER (WHERE loaded IS NOT NULL) AS o_loaded
       FROM obs GROUP BY load_id)
SELECT l.load_id, l.source_uri, l.graph_uri, l.format, l.file_path, l.repo, l.stage,
       coalesce(f.o_status, l.status) AS status,
       coalesce(f.o_details, l.error_details) AS error_details,
       coalesce(f.o_errors, l.errors) AS errors,
       l.submitted_at,
       CASE WHEN l.started_at IS NULL OR l.started_at = 0 THEN coalesce(f.o_started, l.started_at) ELSE l.started_at END AS started_at,
       CASE WHEN l.completed_at IS NULL OR l.completed_at = 0 THEN coalesce(f.o_completed, l.completed_at) ELSE l.completed_at END AS completed_at,
       CASE WHEN l.failed_at IS NULL OR l.failed_at = 0 THEN coalesce(f.o_failed, l.failed_at) ELSE l.failed_at END AS failed_at,
       coalesce(f.o_total, l.total_records) AS total_records,
       coalesce(f.o_loaded, l.loaded_records) AS loaded_records,
       l.added_seq
FROM latest l LEFT JOIN folded f USING (load_id)
