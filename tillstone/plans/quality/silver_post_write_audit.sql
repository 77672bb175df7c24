WITH both_layers AS (
    SELECT 'regions' AS table_name, 'bronze' AS layer, region_id AS key_id, * FROM bronze_regions
    UNION ALL BY NAME
    SELECT 'regions' AS table_name, 'silver' AS layer, region_id AS key_id, * FROM silver_regions
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, 'bronze' AS layer, customer_id AS key_id, * FROM ranked_customers
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, 'silver' AS layer, customer_id AS key_id, * FROM silver_customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, 'bronze' AS layer, product_id AS key_id, * FROM typed_products
    WHERE NOT is_incoming
    UNION ALL BY NAME
    SELECT 'products' AS table_name, 'silver' AS layer, product_id AS key_id, * FROM silver_products
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, 'bronze' AS layer, order_id AS key_id, * FROM ranked_orders
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, 'silver' AS layer, order_id AS key_id, * FROM silver_orders
    UNION ALL BY NAME
    SELECT 'order_details' AS table_name, 'bronze' AS layer, order_detail_id AS key_id, * FROM ranked_order_details
    UNION ALL BY NAME
    SELECT 'order_details' AS table_name, 'silver' AS layer, order_detail_id AS key_id, * FROM silver_order_details
),
checks (table_name, names) AS (
    VALUES
        ('regions', ['duplicate_key', 'blank_region_name', 'blank_country']),
        ('customers', ['duplicate_key', 'invalid_region']),
        ('products', ['duplicate_key', 'blank_category', 'invalid_price']),
        ('orders', ['duplicate_key', 'invalid_customer', 'future_date']),
        ('order_details', ['duplicate_key', 'invalid_quantity', 'invalid_price', 'invalid_product'])
),
checked AS (
    SELECT
        table_name,
        check_name,
        layer,
        CASE check_name
            WHEN 'duplicate_key' THEN copy_no = 2
            WHEN 'blank_region_name' THEN coalesce(trim(region_name, ' '), '') = ''
            WHEN 'blank_country' THEN coalesce(trim(country, ' '), '') = ''
            WHEN 'blank_category' THEN category IS NULL
            WHEN 'invalid_price' THEN unit_price <= 0
            WHEN 'invalid_quantity' THEN quantity <= 0
            WHEN 'future_date' THEN order_date > DATE '2025-12-31'
            WHEN 'invalid_region' THEN (region_id IN (SELECT region_id FROM bronze_regions)) IS NOT TRUE
            WHEN 'invalid_customer' THEN (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE
            WHEN 'invalid_product' THEN (product_id IN (SELECT product_id FROM bronze_products)) IS NOT TRUE
        END AS is_broken
    FROM (SELECT table_name, unnest(names) AS check_name FROM checks)
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY table_name, layer, key_id) AS copy_no FROM both_layers
    ) USING (table_name)
)
SELECT
    table_name,
    check_name,
    count(*) FILTER (is_broken AND layer = 'bronze') AS bronze_violations,
    count(*) FILTER (is_broken AND layer = 'silver') AS silver_violations
FROM checked
GROUP BY table_name, check_name
