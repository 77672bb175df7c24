SELECT
    product_id,
    list_price,
    sum(quantity)::BIGINT AS total_quantity,
    sum(sales_amount)::DECIMAL(31, 2) AS total_sales,
    count(*) FILTER (unit_price < list_price) AS lines_below,
    count(*) FILTER (unit_price > list_price) AS lines_above,
    sum(quantity * (list_price - unit_price)::DECIMAL(21, 2))::DECIMAL(31, 2) AS discount_amount
FROM gold_fact_sales
JOIN (
    SELECT product_id, first(unit_price ORDER BY modified_date DESC NULLS LAST, unit_price) AS list_price
    FROM gold_dim_product
    GROUP BY product_id
) USING (product_id)
GROUP BY product_id, list_price
