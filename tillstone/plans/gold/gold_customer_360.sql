SELECT
    gold_dim_customer.* EXCLUDE (modified_date),
    coalesce(order_count, 0) AS total_orders,
    coalesce(units, 0)::BIGINT AS total_quantity,
    coalesce(sales, 0)::DECIMAL(31, 2) AS total_sales
FROM gold_dim_customer
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS units, sum(sales_amount) AS sales
    FROM gold_fact_sales
    GROUP BY customer_id
) USING (customer_id)
