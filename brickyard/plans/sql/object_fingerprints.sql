-- MD5 of every object body at hand and whether it equals the listed checksum.
SELECT object_uri, md5(body) AS md5, coalesce(md5(body) = lower(checksum), false) AS matches
FROM store_objects WHERE body IS NOT NULL
