-- The rows of all five raw extracts, each with its business key.
SELECT 'regions' AS table_name, region_id AS key_id, to_json(t) AS document FROM bronze_regions AS t
UNION ALL
SELECT 'customers', customer_id, to_json(t) FROM bronze_customers AS t
UNION ALL
SELECT 'products', product_id, to_json(t) FROM bronze_products AS t
UNION ALL
SELECT 'orders', order_id, to_json(t) FROM bronze_orders AS t
UNION ALL
SELECT 'order_details', order_detail_id, to_json(t) FROM bronze_order_details AS t
