WITH missing AS (SELECT * FROM fact_sales_merge EXCEPT ALL SELECT * FROM gold_fact_sales),
outdated AS (SELECT * FROM gold_fact_sales EXCEPT ALL SELECT * FROM fact_sales_merge)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (is_missing) AS missing_rows,
    count(*) FILTER (NOT is_missing) AS outdated_rows,
    sum(if(is_missing, sales_amount, -sales_amount))::DECIMAL(31, 2) AS sales_correction
FROM (SELECT *, true AS is_missing FROM missing UNION ALL SELECT *, false FROM outdated)
GROUP BY ALL
