WITH reasons (table_name, names) AS (
    VALUES
        ('customers', ['Duplicate CustomerID', 'Invalid RegionID']),
        ('products', ['Missing Category', 'Invalid UnitPrice']),
        ('orders', ['Invalid CustomerID', 'Future OrderDate']),
        ('order_details', ['Duplicate OrderDetailID', 'Invalid Quantity', 'Invalid UnitPrice', 'Invalid ProductID'])
)
SELECT table_name, rejection_reason, count(r.table_name) AS row_count, row_count / bronze_rows AS bronze_share
FROM (SELECT table_name, unnest(names) AS rejection_reason FROM reasons)
LEFT JOIN rejected_keys AS r USING (table_name, rejection_reason)
LEFT JOIN (SELECT table_name, count(*) AS bronze_rows FROM raw_rows GROUP BY table_name) USING (table_name)
GROUP BY table_name, rejection_reason, bronze_rows
