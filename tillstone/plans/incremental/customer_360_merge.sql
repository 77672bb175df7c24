SELECT
    customer_id,
    concat_ws(' ', first_name, last_name) AS customer_name,
    email,
    region_id,
    region_name,
    country,
    signup_date,
    coalesce(order_count, 0) AS total_orders,
    coalesce(units, 0)::BIGINT AS total_quantity,
    coalesce(sales, 0)::DECIMAL(31, 2) AS total_sales
FROM customers_upsert
JOIN silver_regions USING (region_id)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS units, sum(sales_amount) AS sales
    FROM fact_sales_merge
    GROUP BY customer_id
) USING (customer_id)
