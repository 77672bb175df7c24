WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS basket_count,
    count(*) / a.baskets AS confidence_ab,
    count(*) / b.baskets AS confidence_ba,
    count(*) / a.baskets * (SELECT count(DISTINCT order_id) FROM basket_items) / b.baskets AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
