WITH next_catalogue AS (
    SELECT product_id FROM typed_products WHERE is_incoming AND category IS NOT NULL AND unit_price > 0
)
SELECT
    order_id,
    order_detail_id,
    customer_id,
    product_id,
    region_id,
    order_date,
    status,
    quantity,
    unit_price,
    (quantity * unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS sales_amount
FROM silver_order_details
JOIN silver_orders USING (order_id)
JOIN next_catalogue USING (product_id)
JOIN silver_customers USING (customer_id)
JOIN silver_regions USING (region_id)
