-- Each step keeps one row per frequent set and order that holds it.
WITH twos AS (
    SELECT x.order_id, x.product_id AS product_a, y.product_id AS product_b
    FROM basket_items AS x JOIN basket_items AS y ON x.order_id = y.order_id AND x.product_id < y.product_id
    QUALIFY count(*) OVER (PARTITION BY x.product_id, y.product_id) >= 5
),
threes AS (
    SELECT x.*, y.product_b AS product_c
    FROM twos AS x JOIN twos AS y USING (order_id, product_a)
    WHERE x.product_b < y.product_b
    QUALIFY count(*) OVER (PARTITION BY product_a, x.product_b, y.product_b) >= 5
)
SELECT product_a, product_b, product_c, NULL::BIGINT AS product_d, count(*) AS basket_count
FROM threes
GROUP BY product_a, product_b, product_c
UNION ALL
SELECT product_a, product_b, x.product_c, y.product_c, count(*)
FROM threes AS x JOIN threes AS y USING (order_id, product_a, product_b)
WHERE x.product_c < y.product_c
GROUP BY product_a, product_b, x.product_c, y.product_c
HAVING count(*) >= 5
