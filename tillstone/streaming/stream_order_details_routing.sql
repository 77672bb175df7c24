SELECT *, 'Valid' AS outcome FROM silver_order_details
UNION ALL
SELECT * FROM quarantine_order_details
