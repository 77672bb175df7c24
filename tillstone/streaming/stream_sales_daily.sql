-- The stream ends where the batch jobs do.
SELECT * FROM gold_sales_daily
