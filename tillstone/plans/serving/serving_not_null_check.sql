WITH required (table_name, names) AS (
    VALUES
        ('fact_sales', 'order_id order_detail_id customer_id product_id region_id order_date'),
        ('fact_sales', 'quantity unit_price sales_amount'),
        ('dim_customer', 'customer_id region_id region_name country'),
        ('dim_product', 'product_id product_name category unit_price'),
        ('dim_region', 'region_id region_name country'),
        ('sales_daily', 'order_date total_sales total_orders total_quantity'),
        ('customer_360', 'customer_id region_id country total_orders total_quantity total_sales')
)
SELECT table_name, column_name, count(*) FILTER (is_missing) AS null_count
FROM (SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM required)
LEFT JOIN serving_cells USING (table_name, column_name)
GROUP BY table_name, column_name
