SELECT
    order_date,
    sum(if(is_new, 0, sales_amount))::DECIMAL(31, 2) AS old_sales,
    sum(if(is_new, sales_amount, 0))::DECIMAL(31, 2) AS new_sales,
    count(DISTINCT order_id) FILTER (NOT is_new) AS old_orders,
    count(DISTINCT order_id) FILTER (is_new) AS new_orders,
    sum(if(is_new, 0, quantity))::BIGINT AS old_quantity,
    sum(if(is_new, quantity, 0))::BIGINT AS new_quantity
FROM (SELECT *, false AS is_new FROM gold_fact_sales UNION ALL SELECT *, true FROM fact_sales_merge)
GROUP BY order_date
HAVING old_sales <> new_sales OR old_orders <> new_orders OR old_quantity <> new_quantity
