-- The lines after the header. A well-formed record has no problem.
SELECT
    *,
    CASE
        WHEN names IS NULL OR fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
    END AS problem
FROM delivered_lines JOIN delivered_headers USING (file_id, source_object)
WHERE NOT is_header
