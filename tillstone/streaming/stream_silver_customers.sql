-- The stream ends where the batch job does.
SELECT * FROM silver_customers
