-- One row per value in the raw extracts, as text.
SELECT table_name, unnest(json_keys(document)) AS column_name, unnest(json_extract_string(document, '$.*')) AS text
FROM raw_rows
