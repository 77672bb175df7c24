SELECT * EXCLUDE (version, has_region) FROM ranked_customers WHERE version = 1 AND has_region
