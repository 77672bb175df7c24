-- The rows of all four quarantine tables, reduced to their keys.
SELECT 'customers' AS table_name, rejection_reason, customer_id AS key_id FROM quarantine_customers
UNION ALL
SELECT 'products', rejection_reason, product_id FROM quarantine_products
UNION ALL
SELECT 'orders', rejection_reason, order_id FROM quarantine_orders
UNION ALL
SELECT 'order_details', rejection_reason, order_detail_id FROM quarantine_order_details
