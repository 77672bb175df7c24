SELECT * EXCLUDE (rejection_reason, version)
FROM ranked_orders
WHERE version = 1 AND (rejection_reason IS NULL OR order_id IS NULL)
