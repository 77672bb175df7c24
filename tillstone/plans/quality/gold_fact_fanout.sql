SELECT
    order_detail_id,
    product_id,
    region_id,
    (SELECT count(*) FROM silver_products AS p WHERE p.product_id = facts.product_id) AS product_copies,
    (SELECT count(*) FROM silver_regions AS r WHERE r.region_id = facts.region_id) AS region_copies,
    (sum(sales_amount) - min(sales_amount))::DECIMAL(31, 2) AS excess_amount
FROM gold_fact_sales AS facts
GROUP BY order_detail_id, product_id, region_id
HAVING count(*) > 1
