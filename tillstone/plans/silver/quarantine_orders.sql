SELECT * EXCLUDE (version) FROM ranked_orders WHERE version = 1 AND rejection_reason IS NOT NULL
