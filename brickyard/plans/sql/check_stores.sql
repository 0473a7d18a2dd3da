-- Cache (source) against mirror (destination), path by path.
WITH s AS (SELECT path, size, checksum FROM store_objects WHERE store = 'brick-cache'),
     d AS (SELECT path, size, checksum FROM store_objects WHERE store = 'brick-mirror')
SELECT coalesce(s.path, d.path) AS path,
       CASE WHEN d.path IS NULL THEN 'source_only'
            WHEN s.path IS NULL THEN 'dest_only'
            WHEN s.size IS NOT DISTINCT FROM d.size AND s.checksum IS NOT DISTINCT FROM d.checksum THEN 'match'
            ELSE 'differ' END AS result,
       s.size AS source_size,
       d.size AS dest_size
FROM s FULL OUTER JOIN d ON s.path = d.path
