WITH counts (table_name, silver_rows, rejected_rows) AS (
    SELECT 'regions', (SELECT count(*) FROM silver_regions), 0
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM silver_customers), count(*) FROM quarantine_customers
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM silver_products), count(*)
    FROM typed_products
    WHERE NOT is_incoming AND (category IS NULL OR unit_price <= 0)
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM silver_orders), count(*) FROM quarantine_orders
    UNION ALL
    SELECT 'order_details', (SELECT count(*) FROM silver_order_details), count(*)
    FROM ranked_order_details
    WHERE version > 1 OR quantity <= 0 OR unit_price <= 0 OR NOT has_product
)
SELECT
    table_name,
    (SELECT count(*) FROM raw_rows AS r WHERE r.table_name = counts.table_name) AS bronze_rows,
    silver_rows,
    (SELECT count(*) FROM rejected_keys AS r WHERE r.table_name = counts.table_name) AS quarantine_rows,
    rejected_rows,
    (SELECT count(*) FROM silently_dropped_rows AS r WHERE r.table_name = counts.table_name) AS dropped_rows
FROM counts
