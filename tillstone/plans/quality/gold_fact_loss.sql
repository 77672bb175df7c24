SELECT
    order_detail_id,
    order_id,
    product_id,
    CASE
        WHEN (order_id IN (SELECT order_id FROM bronze_orders)) IS NOT TRUE THEN 'order_missing'
        WHEN (order_id IN (SELECT order_id FROM silver_orders)) IS NOT TRUE THEN 'order_rejected'
        WHEN (product_id IN (SELECT product_id FROM silver_products)) IS NOT TRUE THEN 'product_rejected'
        ELSE 'region_rejected'
    END AS cause,
    (quantity * unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS lost_amount
FROM silver_order_details AS lines
ANTI JOIN gold_fact_sales AS facts ON lines.order_detail_id IS NOT DISTINCT FROM facts.order_detail_id
