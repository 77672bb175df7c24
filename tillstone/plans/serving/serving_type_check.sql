WITH limited (table_name, names) AS (
    VALUES
        ('fact_sales', 'customer_id product_id region_id status sales_amount'),
        ('dim_customer', 'customer_id customer_name email region_id region_name country'),
        ('dim_product', 'product_id product_name category'),
        ('dim_region', 'region_id region_name country'),
        ('sales_daily', 'total_sales total_orders'),
        ('customer_360', 'customer_id customer_name email region_id region_name country total_orders total_sales')
)
SELECT table_name, column_name, count(*) FILTER (is_oversized) AS violations
FROM (SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM limited)
LEFT JOIN serving_cells USING (table_name, column_name)
GROUP BY table_name, column_name
