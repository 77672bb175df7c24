SELECT
    order_date,
    sum(sales_amount)::DECIMAL(31, 2) AS total_sales,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity
FROM gold_fact_sales
GROUP BY order_date
