-- Gold as a full rebuild would give it from Silver with all batches applied and the passing orders released.
WITH final_orders AS (
    SELECT *
    FROM (
        SELECT * FROM orders_upsert
        UNION ALL
        SELECT * EXCLUDE (rejection_reason), NULL
        FROM quarantine_orders
        WHERE order_id IN (SELECT order_id FROM quarantine_replay_orders WHERE outcome = 'Released')
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_date DESC NULLS LAST, batch_no NULLS FIRST) = 1
),
facts AS (
    SELECT customer_id, order_date, quantity * lines.unit_price::DECIMAL(21, 2) AS sales, quantity AS units
    FROM order_details_append AS lines
    JOIN final_orders USING (order_id)
    JOIN silver_products USING (product_id)
    JOIN dim_customer_merge USING (customer_id)
)
SELECT table_name, row_count, sales::DECIMAL(31, 2) AS total_sales, units::BIGINT AS total_quantity
FROM (
    SELECT 'fact_sales', count(*), coalesce(sum(sales), 0), coalesce(sum(units), 0) FROM facts
    UNION ALL
    SELECT 'dim_customer', count(*), NULL, NULL FROM dim_customer_merge
    UNION ALL
    SELECT 'dim_product', count(*), NULL, NULL FROM gold_dim_product
    UNION ALL
    SELECT 'dim_region', count(*), NULL, NULL FROM gold_dim_region
    UNION ALL
    SELECT 'sales_daily', count(DISTINCT [order_date]), coalesce(sum(sales), 0), coalesce(sum(units), 0) FROM facts
    UNION ALL
    SELECT 'customer_360', count(*), coalesce(sum(sales), 0), coalesce(sum(units), 0)
    FROM dim_customer_merge
    LEFT JOIN (SELECT customer_id, sum(sales) AS sales, sum(units) AS units FROM facts GROUP BY ALL) USING (customer_id)
) AS totals (table_name, row_count, sales, units)
