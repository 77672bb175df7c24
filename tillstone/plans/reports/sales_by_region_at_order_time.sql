WITH periods AS (
    SELECT
        customer_id,
        region_id,
        if(valid_from = min(valid_from) OVER (PARTITION BY customer_id), DATE '-infinity', valid_from::DATE) AS starts,
        coalesce(valid_to::DATE, DATE 'infinity') AS ends
    FROM customer_history
)
SELECT
    if(periods.customer_id IS NULL, facts.region_id, periods.region_id) AS region_then,
    facts.region_id AS region_now,
    count(DISTINCT order_id) AS total_orders,
    sum(sales_amount)::DECIMAL(31, 2) AS total_sales
FROM gold_fact_sales AS facts
LEFT JOIN periods ON facts.customer_id = periods.customer_id AND order_date >= starts AND order_date < ends
GROUP BY 1, 2
