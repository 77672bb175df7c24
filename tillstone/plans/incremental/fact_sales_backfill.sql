SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    replaced,
    count(*) AS row_count,
    sum(sales_amount)::DECIMAL(31, 2) AS total_sales
FROM (SELECT *, false AS replaced FROM gold_fact_sales UNION ALL SELECT *, true FROM fact_sales_merge)
WHERE replaced = coalesce(order_date BETWEEN DATE '2025-12-01' AND DATE '2026-01-31', false)
GROUP BY ALL
