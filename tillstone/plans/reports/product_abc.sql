SELECT
    product_id,
    sales::DECIMAL(31, 2) AS total_sales,
    row_number() OVER ranking AS sales_rank,
    (sum(sales) OVER ranking)::DECIMAL(31, 2) AS cumulative_sales,
    CASE
        WHEN sales = 0 THEN 'C'
        WHEN 100 * (cumulative_sales - sales) < 80 * sum(sales) OVER () THEN 'A'
        WHEN 100 * (cumulative_sales - sales) < 95 * sum(sales) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT product_id, coalesce(sum(sales_amount), 0) AS sales
    FROM (SELECT DISTINCT product_id FROM gold_dim_product WHERE product_id IS NOT NULL)
    LEFT JOIN gold_fact_sales USING (product_id)
    GROUP BY product_id
)
WINDOW ranking AS (ORDER BY sales DESC, product_id)
