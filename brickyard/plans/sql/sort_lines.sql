-- Every line in byte order of its text, duplicates kept.
SELECT (row_number() OVER (ORDER BY line, line_id) - 1)::BIGINT AS pos, line FROM rdf_lines
