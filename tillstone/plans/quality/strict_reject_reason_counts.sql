WITH lines AS (SELECT * FROM ranked_order_details WHERE version = 1),
catalogue AS (SELECT * FROM typed_products WHERE NOT is_incoming),
counts (table_name, rejection_reason, row_count) AS (
    SELECT table_name, rejection_reason, row_count
    FROM reject_reason_counts
    WHERE rejection_reason NOT IN ('Invalid Quantity', 'Invalid UnitPrice')
    UNION ALL
    SELECT 'regions', 'Missing RegionID', count(*) FROM bronze_regions WHERE region_id IS NULL
    UNION ALL
    SELECT 'regions', 'Missing RegionName', count(*) FROM bronze_regions WHERE trim(coalesce(region_name, ''), ' ') = ''
    UNION ALL
    SELECT 'regions', 'Missing Country', count(*) FROM bronze_regions WHERE trim(coalesce(country, ''), ' ') = ''
    UNION ALL
    SELECT 'products', 'Invalid UnitPrice', count(*) FROM catalogue WHERE coalesce(unit_price, 0) <= 0
    UNION ALL
    SELECT 'orders', 'Duplicate OrderID', count(*) FROM ranked_orders WHERE version > 1
    UNION ALL
    SELECT 'order_details', 'Invalid Quantity', count(*) FROM lines WHERE coalesce(quantity, 0) <= 0
    UNION ALL
    SELECT 'order_details', 'Invalid UnitPrice', count(*) FROM lines WHERE coalesce(unit_price, 0) <= 0
)
SELECT table_name, rejection_reason, row_count, row_count / bronze_rows AS bronze_share
FROM counts LEFT JOIN (SELECT table_name, count(*) AS bronze_rows FROM raw_rows GROUP BY table_name) USING (table_name)
