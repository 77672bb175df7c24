SELECT
    customer_id,
    concat_ws(' ', first_name, last_name) AS customer_name,
    email,
    region_id,
    region_name,
    country,
    signup_date,
    modified_date
FROM silver_customers JOIN silver_regions USING (region_id)
