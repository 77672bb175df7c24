WITH contents AS (
    SELECT source_object, min(file_id) AS file_id, count(*) AS copies
    FROM source_files
    WHERE source_object IN (SELECT source_object FROM ingest_control WHERE is_active AND source_type = 'CSV')
    GROUP BY source_object, csv_text
)
SELECT
    source_object,
    count(*) AS loaded_files,
    sum(copies - 1)::BIGINT AS resent_files,
    coalesce(sum(records - malformed), 0)::BIGINT AS loaded_rows,
    coalesce(sum(malformed), 0)::BIGINT AS malformed_rows
FROM contents
LEFT JOIN (
    SELECT file_id, count(*) AS records, count(problem) AS malformed FROM delivered_records GROUP BY file_id
) USING (file_id)
GROUP BY source_object
