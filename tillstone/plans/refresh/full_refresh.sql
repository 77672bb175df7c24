SELECT 'bronze' AS layer, table_name, bronze_rows AS row_count FROM layer_reconciliation
UNION ALL
SELECT 'silver', table_name, silver_rows FROM layer_reconciliation
UNION ALL
SELECT 'quarantine', table_name, quarantine_rows FROM layer_reconciliation WHERE table_name <> 'regions'
UNION ALL
SELECT 'gold', table_name, gold_rows FROM serving_load
UNION ALL
SELECT 'serving', table_name, record_count FROM serving_load
