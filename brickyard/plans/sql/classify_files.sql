-- File type and path parts of every distinct snapshot path.
WITH p AS (SELECT DISTINCT path FROM snapshot_entries),
     s AS (SELECT path, list_filter(string_split(path, '/'), lambda x: x <> '') AS segments FROM p)
SELECT path,
       CASE
         WHEN regexp_matches(path, '(?i)\.nt(\.(gz|bz2|xz))?$') THEN 'N-Triples'
         WHEN regexp_matches(path, '(?i)\.ttl(\.(gz|bz2|xz))?$') THEN 'Turtle'
         WHEN regexp_matches(path, '(?i)\.(rdf|owl)(\.(gz|bz2|xz))?$') THEN 'RDF/XML'
         WHEN regexp_matches(path, '(?i)\.nq(\.(gz|bz2|xz))?$') THEN 'N-Quads'
         WHEN regexp_matches(path, '(?i)\.trig(\.(gz|bz2|xz))?$') THEN 'TriG'
         WHEN regexp_matches(path, '(?i)\.jsonld(\.(gz|bz2|xz))?$') THEN 'JSON-LD'
         WHEN regexp_matches(path, '(?i)\.csv(\.(gz|bz2|xz))?$') THEN 'CSV'
         WHEN regexp_matches(path, '(?i)\.tsv(\.(gz|bz2|xz))?$') THEN 'TSV'
         WHEN regexp_matches(path, '(?i)\.json(\.(gz|bz2|xz))?$') THEN 'JSON'
         WHEN regexp_matches(path, '(?i)\.xml(\.(gz|bz2|xz))?$') THEN 'XML'
         WHEN regexp_matches(path, '(?i)\.txt(\.(gz|bz2|xz))?$') THEN 'Text'
         WHEN regexp_matches(path, '(?i)\.hdt$') THEN 'HDT'
         WHEN regexp_matches(path, '(?i)\.parquet$') THEN 'Parquet'
         WHEN regexp_matches(path, '(?i)\.zip$') THEN 'ZIP'
         WHEN regexp_matches(path, '(?i)\.tar$') THEN 'TAR'
         WHEN regexp_matches(path, '(?i)\.tar\.gz$') THEN 'TAR.GZ'
         WHEN regexp_matches(path, '(?i)\.tar\.bz2$') THEN 'TAR.BZ2'
         WHEN regexp_matches(path, '(?i)\.tar\.xz$') THEN 'TAR.XZ'
         WHEN regexp_matches(path, '(?i)\.7z$') THEN '7Z'
         WHEN regexp_matches(path, '(?i)\.(db|sqlite|sqlite3)$') THEN 'SQLite'
         WHEN regexp_matches(path, '(?i)\.bin$') THEN 'Binary'
         WHEN regexp_matches(path, '(?i)\.dat$') THEN 'Data'
         ELSE 'Other' END AS type,
       segments[len(segments)] AS basename,
       CASE WHEN len(segments) > 1 THEN array_to_string(segments[1:len(segments) - 1], '/') ELSE '' END AS dirname,
       CASE WHEN strpos(segments[len(segments)], '.') > 0 THEN regexp_extract(segments[len(segments)], '\.([^.]*)$', 1) END AS extension,
       segments
FROM s
