-- The different products of each order.
SELECT DISTINCT order_id, product_id FROM gold_fact_sales
