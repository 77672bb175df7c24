WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT DISTINCT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month FROM gold_dim_customer)
    WHERE customer_id IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(sales_amount)::DECIMAL(31, 2) AS total_sales
FROM members JOIN gold_fact_sales USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY 1, 2, 3
