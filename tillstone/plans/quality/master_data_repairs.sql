WITH lines AS (
    SELECT
        customer_id,
        region_id,
        product_id,
        quantity * unit_price::DECIMAL(21, 2) AS amount,
        (customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE AS no_customer,
        (region_id IN (SELECT region_id FROM silver_regions)) IS NOT TRUE AS no_region,
        (product_id IN (SELECT product_id FROM silver_products)) IS NOT TRUE AS no_product
    FROM silver_order_details
    JOIN ranked_orders USING (order_id)
    LEFT JOIN silver_customers USING (customer_id)
    WHERE version = 1 AND (order_date > DATE '2025-12-31') IS NOT TRUE
), blocked AS (
    SELECT 'customers' AS table_name, customer_id AS key_id, amount, no_product AS has_other_gap
    FROM lines WHERE no_customer
    UNION ALL
    SELECT 'regions', region_id, amount, no_product FROM lines WHERE no_region AND NOT no_customer
    UNION ALL
    SELECT 'products', product_id, amount, no_customer OR no_region FROM lines WHERE no_product
)
SELECT
    table_name,
    key_id,
    count(*) AS blocked_lines,
    sum(amount)::DECIMAL(31, 2) AS blocked_amount,
    sum(if(has_other_gap, 0, amount))::DECIMAL(31, 2) AS recoverable_amount
FROM blocked
GROUP BY ALL
