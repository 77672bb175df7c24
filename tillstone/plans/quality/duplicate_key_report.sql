SELECT table_name, key_id, count(*) AS row_count, count(DISTINCT document) AS distinct_rows
FROM raw_rows
GROUP BY table_name, key_id
HAVING count(*) > 1
