SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS total_orders,
        sum(sales_amount)::DECIMAL(31, 2) AS total_sales
    FROM gold_fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
)
