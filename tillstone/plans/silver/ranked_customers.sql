-- Every typed Bronze row. Version 1 of each id is its survivor.
SELECT
    * EXCLUDE (batch_no, is_incoming),
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY modified_date DESC NULLS LAST, first_name, last_name, email, region_id, signup_date
    ) AS version,
    coalesce(region_id IN (SELECT region_id FROM bronze_regions), false) AS has_region
FROM typed_customers
WHERE NOT is_incoming
