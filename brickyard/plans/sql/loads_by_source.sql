-- Every (load, latest status) pair per source file, sorted by load id.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM loader_polls WHERE load_id IS NOT NULL AND json_valid(payload)),
     o AS (SELECT load_id, observed_at, seq, json_extract(payload, '$.payload.overallStatus') AS os FROM p
           WHERE json_type(payload::JSON, '$.payload.overallStatus') = 'OBJECT'),
     latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY observed_at DESC, seq DESC) AS rn FROM o) WHERE rn = 1),
     f AS (SELECT load_id, coalesce(json_extract_string(os, '$.status'), 'UNKNOWN') AS status, json_extract_string(os, '$.fullUri') AS full_uri
           FROM latest)
SELECT full_uri, count(*) AS n_loads, list({'load_id': load_id, 'status': status} ORDER BY load_id, status) AS loads
FROM f WHERE full_uri IS NOT NULL GROUP BY full_uri
