SELECT order_detail_id, product_id, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction
FROM silver_order_details
JOIN (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM silver_order_details
    GROUP BY product_id
) USING (product_id)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
