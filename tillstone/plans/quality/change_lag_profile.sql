WITH lags AS (
    SELECT 'orders' AS table_name, (modified_date::DATE - order_date)::INTEGER AS lag_days FROM silver_orders
    UNION ALL
    SELECT 'order_details', (lines.modified_date::DATE - order_date)::INTEGER
    FROM silver_order_details AS lines
    JOIN silver_orders USING (order_id)
), placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY lag_days) AS settled_share
    FROM lags
    WHERE lag_days IS NOT NULL
)
SELECT table_name, lag_days, count(*) AS row_count, settled_share FROM placed GROUP BY ALL
