SELECT * EXCLUDE (version, has_product)
FROM ranked_order_details
WHERE version = 1 AND quantity > 0 AND unit_price > 0 AND has_product
