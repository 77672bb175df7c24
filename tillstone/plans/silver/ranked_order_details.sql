-- Every typed Bronze row. Version 1 of each id is its survivor.
SELECT
    * EXCLUDE (batch_no, is_incoming),
    row_number() OVER (
        PARTITION BY order_detail_id ORDER BY modified_date NULLS FIRST, order_id, product_id, quantity, unit_price
    ) AS version,
    coalesce(product_id IN (SELECT product_id FROM bronze_products), false) AS has_product
FROM typed_order_details
WHERE NOT is_incoming
