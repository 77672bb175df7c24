SELECT
    region_id,
    quarter_start,
    (row_number() OVER (PARTITION BY region_id, quarter_start ORDER BY sum(sales_amount) DESC, product_id))::INTEGER
        AS sales_rank,
    product_id,
    sum(sales_amount)::DECIMAL(31, 2) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, date_trunc('quarter', order_date)::DATE AS quarter_start FROM gold_fact_sales)
WHERE order_date IS NOT NULL
GROUP BY region_id, quarter_start, product_id
QUALIFY sales_rank <= 10
