SELECT
    table_name,
    column_name,
    count(raw_cells.table_name) AS row_count,
    count(raw_cells.table_name) - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    count(DISTINCT text) AS distinct_count,
    min(length(text))::INTEGER AS min_length,
    max(length(text))::INTEGER AS max_length
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name
