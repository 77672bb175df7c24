SELECT
    order_id,
    customer_id,
    order_date,
    rejection_reason AS old_reason,
    CASE
        WHEN (customer_id IN (SELECT customer_id FROM customers_upsert)) IS NOT TRUE THEN 'Invalid CustomerID'
        WHEN order_date > DATE '2026-01-03' THEN 'Future OrderDate'
        ELSE 'Released'
    END AS outcome
FROM quarantine_orders
WHERE order_id IS NOT NULL
