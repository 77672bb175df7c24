-- Every typed Bronze row with the first rule it breaks. Version 1 of each id is its survivor.
SELECT
    * EXCLUDE (batch_no, is_incoming),
    CASE
        WHEN NOT coalesce(customer_id IN (SELECT customer_id FROM silver_customers), false) THEN 'Invalid CustomerID'
        WHEN order_date > DATE '2025-12-31' THEN 'Future OrderDate'
    END AS rejection_reason,
    row_number() OVER (
        PARTITION BY order_id ORDER BY modified_date DESC NULLS LAST, customer_id, order_date, status
    ) AS version
FROM typed_orders
WHERE NOT is_incoming
