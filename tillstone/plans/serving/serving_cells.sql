-- One row per value in Gold, as text, with what its serving column makes of it.
WITH gold_rows (table_name, primary_key, nullable, document) AS (
    SELECT 'fact_sales', 'order_detail_id', ['status'], to_json(t) FROM gold_fact_sales AS t
    UNION ALL
    SELECT 'dim_customer', 'customer_id', ['customer_name', 'email', 'signup_date', 'modified_date'], to_json(t)
    FROM gold_dim_customer AS t
    UNION ALL
    SELECT 'dim_product', 'product_id', ['modified_date'], to_json(t) FROM gold_dim_product AS t
    UNION ALL
    SELECT 'dim_region', 'region_id', [], to_json(t) FROM gold_dim_region AS t
    UNION ALL
    SELECT 'sales_daily', 'order_date', [], to_json(t) FROM gold_sales_daily AS t
    UNION ALL
    SELECT 'customer_360', 'customer_id', ['customer_name', 'email', 'region_name', 'signup_date'], to_json(t)
    FROM gold_customer_360 AS t
),
cells AS (
    SELECT *, unnest(json_keys(document)) AS column_name, unnest(json_extract_string(document, '$.*')) AS text
    FROM (SELECT *, row_number() OVER () AS row_no FROM gold_rows)
)
SELECT
    table_name,
    row_no,
    column_name,
    text,
    column_name = primary_key AS is_key,
    text IS NULL AND NOT list_contains(nullable, column_name) AS is_missing,
    text IS NOT NULL AND CASE
        WHEN column_name IN ('customer_id', 'product_id', 'region_id', 'total_orders')
            THEN try_cast(text AS INT) IS NULL
        WHEN column_name IN ('sales_amount', 'total_sales') THEN try_cast(text AS DECIMAL(18, 2)) IS NULL
        WHEN column_name = 'status' THEN length(text) > 50
        WHEN column_name IN ('region_name', 'country', 'category') THEN length(text) > 100
        WHEN column_name IN ('customer_name', 'product_name') THEN length(text) > 200
        WHEN column_name = 'email' THEN length(text) > 255
        ELSE false
    END AS is_oversized
FROM cells
