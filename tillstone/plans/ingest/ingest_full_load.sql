SELECT
    source_object,
    target_path,
    count(DISTINCT file_id) AS file_count,
    count(line_no) - count(problem) AS loaded_rows,
    count(problem) AS malformed_rows
FROM (
    SELECT DISTINCT source_object, target_path
    FROM ingest_control
    WHERE is_active AND source_type = 'CSV' AND load_type = 'Full'
)
LEFT JOIN source_files USING (source_object)
LEFT JOIN delivered_records USING (source_object, file_id)
GROUP BY source_object, target_path
