-- The columns of the raw extracts, whether or not they have rows.
SELECT table_name, unnest(string_split(names, ' ')) AS column_name
FROM (
    VALUES
        ('regions', 'region_id region_name country'),
        ('customers', 'customer_id first_name last_name email region_id signup_date modified_date'),
        ('products', 'product_id product_name category unit_price modified_date'),
        ('orders', 'order_id customer_id order_date status modified_date'),
        ('order_details', 'order_detail_id order_id product_id quantity unit_price modified_date')
) AS layouts (table_name, names)
