SELECT 'regions' AS table_name, region_id AS key_id, 'incomplete_region' AS cause
FROM (SELECT region_id FROM bronze_regions EXCEPT ALL SELECT region_id FROM silver_regions)
UNION ALL
SELECT 'products', product_id, 'null_price'
FROM typed_products
WHERE NOT is_incoming AND category IS NOT NULL AND unit_price IS NULL
UNION ALL
SELECT 'orders', order_id, 'duplicate_order' FROM ranked_orders WHERE version > 1
UNION ALL
SELECT 'order_details', order_detail_id, if(quantity IS NULL, 'null_quantity', 'null_price')
FROM ranked_order_details
WHERE version = 1 AND has_product AND (quantity > 0 AND unit_price > 0) IS NULL
