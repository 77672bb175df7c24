SELECT used.table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'customers', 'region_id', region_id, 'regions' FROM bronze_customers
    UNION ALL
    SELECT 'orders', 'customer_id', customer_id, 'customers' FROM bronze_orders
    UNION ALL
    SELECT 'order_details', 'order_id', order_id, 'orders' FROM bronze_order_details
    UNION ALL
    SELECT 'order_details', 'product_id', product_id, 'products' FROM bronze_order_details
) AS used (table_name, column_name, missing_id, parent)
ANTI JOIN raw_rows ON raw_rows.table_name = parent AND key_id = missing_id
GROUP BY ALL
