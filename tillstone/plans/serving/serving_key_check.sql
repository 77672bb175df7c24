SELECT table_name, text AS key_value, count(*) AS row_count
FROM serving_cells
WHERE is_key
GROUP BY table_name, text
HAVING count(*) > 1 OR text IS NULL
