WITH listed AS (
    SELECT
        is_incoming,
        product_id,
        list_sort(list(DISTINCT (product_name, category, unit_price))) AS variants,
        min(unit_price) AS price
    FROM typed_products
    WHERE product_id IS NOT NULL AND category IS NOT NULL AND unit_price > 0
    GROUP BY is_incoming, product_id
)
SELECT
    product_id,
    CASE WHEN was.price IS NULL THEN 'added' WHEN now.price IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    was.price AS old_price,
    now.price AS new_price
FROM (SELECT * FROM listed WHERE NOT is_incoming) AS was
FULL JOIN (SELECT * FROM listed WHERE is_incoming) AS now USING (product_id)
WHERE was.variants IS DISTINCT FROM now.variants
