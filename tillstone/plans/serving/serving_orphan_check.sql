WITH served_keys AS (
    SELECT table_name, try_cast(text AS BIGINT) AS id
    FROM serving_cells ANTI JOIN refused_rows USING (row_no)
    WHERE is_key AND table_name <> 'sales_daily'
)
SELECT table_name, id AS missing_id, count(*) AS fact_rows, sum(sales_amount)::DECIMAL(31, 2) AS total_sales
FROM (
    SELECT
        unnest(['dim_customer', 'dim_product', 'dim_region']) AS table_name,
        unnest([customer_id, product_id, region_id]) AS id,
        sales_amount
    FROM gold_fact_sales
    WHERE order_detail_id IN (SELECT id FROM served_keys WHERE table_name = 'fact_sales')
)
ANTI JOIN served_keys USING (table_name, id)
GROUP BY table_name, id
