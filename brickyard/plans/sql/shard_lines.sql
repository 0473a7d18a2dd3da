-- Consecutive shards of ceil(count / 4) lines per source file.
WITH r AS (SELECT line_id, source_uri,
                  row_number() OVER (PARTITION BY source_uri ORDER BY line_no, line_id) - 1 AS rk,
                  ceil(count(*) OVER (PARTITION BY source_uri) / 4.0) AS sz
           FROM rdf_lines)
SELECT line_id, source_uri, floor(rk / sz)::INTEGER AS shard FROM r
