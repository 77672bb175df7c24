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
FROM order_details_append AS lines
JOIN orders_upsert USING (order_id)
JOIN silver_products USING (product_id)
JOIN customers_upsert USING (customer_id)
JOIN silver_regions USING (region_id)
