-- Sync plan from cache to mirror with checksum comparison and no filters.
WITH s AS (SELECT path, size, checksum FROM store_objects WHERE store = 'brick-cache'),
     d AS (SELECT path, size, checksum FROM store_objects WHERE store = 'brick-mirror')
SELECT coalesce(s.path, d.path) AS path,
       CASE WHEN s.path IS NULL THEN 'delete'
            WHEN d.path IS NULL THEN 'copy'
            WHEN s.size IS NOT DISTINCT FROM d.size AND s.checksum IS NOT DISTINCT FROM d.checksum THEN 'skip'
            ELSE 'copy' END AS action,
       CASE WHEN s.path IS NOT NULL THEN s.size ELSE d.size END AS size,
       CASE WHEN s.path IS NOT NULL THEN s.checksum ELSE d.checksum END AS checksum
FROM s FULL OUTER JOIN d ON s.path = d.path
