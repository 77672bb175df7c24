WITH days AS (SELECT region_id, order_date, sum(sales_amount) AS sales FROM gold_fact_sales GROUP BY ALL)
SELECT
    today.region_id,
    today.order_date,
    today.sales::DECIMAL(31, 2) AS total_sales,
    sum(if(today.order_date - past.order_date < 7, past.sales, 0))::DECIMAL(31, 2) AS sales_7d,
    sum(if(today.order_date - past.order_date < 28, past.sales, 0))::DECIMAL(31, 2) AS sales_28d,
    sum(if(year(today.order_date) = year(past.order_date), past.sales, 0))::DECIMAL(31, 2) AS sales_ytd,
    sum(if(today.order_date - past.order_date = 364, past.sales, 0))::DECIMAL(31, 2) AS sales_year_ago
FROM days AS today JOIN days AS past ON today.region_id = past.region_id AND past.order_date <= today.order_date
GROUP BY today.region_id, today.order_date, today.sales
