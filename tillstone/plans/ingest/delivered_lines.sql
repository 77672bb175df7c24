-- The non-empty lines of the delivered files. A badly quoted line has no fields.
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (
    SELECT
        file_id,
        source_object,
        delivery_date,
        generate_subscripts(lines, 1)::INTEGER AS line_no,
        unnest(lines) AS raw_line
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM source_files
    )
)
WHERE raw_line <> ''
