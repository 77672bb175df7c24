-- Applying the batches in order leaves the latest row of each id; on equal times, the one that was stored first.
SELECT *
FROM (
    SELECT *, NULL::INTEGER AS batch_no FROM silver_orders
    UNION ALL
    SELECT * EXCLUDE (is_incoming)
    FROM typed_orders
    WHERE is_incoming
        AND order_id IS NOT NULL
        AND customer_id IN (SELECT customer_id FROM customers_upsert)
        AND (order_date > DATE '2026-01-03') IS NOT TRUE
)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY modified_date DESC NULLS LAST, batch_no NULLS FIRST, customer_id, order_date, status
) = 1
