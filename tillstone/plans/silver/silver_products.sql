SELECT * EXCLUDE (is_incoming) FROM typed_products WHERE NOT is_incoming AND category IS NOT NULL AND unit_price > 0
