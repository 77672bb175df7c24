SELECT product_id, product_name, category, unit_price, modified_date FROM silver_products
