SELECT
    grouping(order_month, country, category)::INTEGER AS summed_over,
    order_month,
    country,
    category,
    sum(sales_amount)::DECIMAL(31, 2) AS total_sales,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM gold_fact_sales)
JOIN (SELECT region_id, min(country) AS country FROM gold_dim_region GROUP BY region_id) USING (region_id)
JOIN (SELECT product_id, min(category) AS category FROM gold_dim_product GROUP BY product_id) USING (product_id)
GROUP BY CUBE (order_month, country, category)
HAVING count(*) > 0
