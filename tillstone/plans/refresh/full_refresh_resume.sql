SELECT
    'silver_' || table_name AS job_name,
    if(table_name IN ('regions', 'customers', 'products'), 1, 2) AS finished_in_run,
    silver_rows AS row_count
FROM layer_reconciliation
UNION ALL
SELECT 'gold_build', 2, sum(gold_rows)::BIGINT FROM serving_load
UNION ALL
SELECT 'serving_load', 2, sum(record_count)::BIGINT FROM serving_load
