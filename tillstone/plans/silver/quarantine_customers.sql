SELECT * EXCLUDE (version, has_region), if(version > 1, 'Duplicate CustomerID', 'Invalid RegionID') AS rejection_reason
FROM ranked_customers
WHERE version > 1 OR NOT has_region
