SELECT *, order_count / sum(order_count) OVER (PARTITION BY order_month) AS order_share
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status,
        count(DISTINCT order_id) AS order_count,
        count(*) FILTER (sales_amount IS NULL) AS empty_orders,
        coalesce(sum(sales_amount), 0)::DECIMAL(31, 2) AS total_sales
    FROM silver_orders LEFT JOIN (SELECT order_id, sales_amount FROM gold_fact_sales) USING (order_id)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
