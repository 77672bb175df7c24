SELECT
    order_id,
    order_detail_id,
    customer_id,
    product_id,
    region_id,
    order_date,
    status,
    quantity,
    lines.unit_price,
    (quantity * lines.unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS sales_amount
FROM silver_order_details AS lines
JOIN silver_orders USING (order_id)
JOIN silver_products USING (product_id)
JOIN silver_customers USING (customer_id)
JOIN silver_regions USING (region_id)
