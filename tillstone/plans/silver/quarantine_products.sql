WITH catalogue AS (SELECT * EXCLUDE (is_incoming) FROM typed_products WHERE NOT is_incoming)
SELECT *, 'Missing Category' AS rejection_reason FROM catalogue WHERE category IS NULL
UNION ALL
SELECT *, 'Invalid UnitPrice' FROM catalogue WHERE unit_price <= 0
