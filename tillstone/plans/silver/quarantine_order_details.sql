SELECT * EXCLUDE (version, has_product)
FROM (
    SELECT *, 'Duplicate OrderDetailID' AS rejection_reason FROM ranked_order_details WHERE version > 1
    UNION ALL
    SELECT *, 'Invalid Quantity' FROM ranked_order_details WHERE version = 1 AND quantity <= 0
    UNION ALL
    SELECT *, 'Invalid UnitPrice' FROM ranked_order_details WHERE version = 1 AND unit_price <= 0
    UNION ALL
    SELECT *, 'Invalid ProductID' FROM ranked_order_details WHERE version = 1 AND NOT has_product
)
