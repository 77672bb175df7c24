-- Stored rows never change, so each id keeps the survivor of the first delivery that had a valid row for it.
SELECT *
FROM (
    SELECT *, NULL::INTEGER AS batch_no FROM silver_order_details
    UNION ALL
    SELECT * EXCLUDE (is_incoming)
    FROM typed_order_details
    WHERE is_incoming
        AND order_detail_id IS NOT NULL
        AND quantity > 0
        AND unit_price > 0
        AND product_id IN (SELECT product_id FROM bronze_products)
)
QUALIFY row_number() OVER (
    PARTITION BY order_detail_id
    ORDER BY batch_no NULLS FIRST, modified_date NULLS FIRST, order_id, product_id, quantity, unit_price
) = 1
