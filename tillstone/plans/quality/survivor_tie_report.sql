WITH customers AS (
    SELECT DISTINCT * FROM typed_customers
    WHERE NOT is_incoming
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY modified_date DESC NULLS LAST) = 1
), headers AS (
    SELECT DISTINCT * FROM typed_orders
    WHERE NOT is_incoming
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY modified_date DESC NULLS LAST) = 1
), lines AS (
    SELECT DISTINCT * FROM typed_order_details
    WHERE NOT is_incoming
    QUALIFY rank() OVER (PARTITION BY order_detail_id ORDER BY modified_date NULLS FIRST) = 1
), winners AS (
    -- Inside a list, null counts as a value.
    SELECT 'customers' AS table_name, customer_id AS key_id, modified_date, count(*) AS tied_versions, concat_ws(
        ', ',
        if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
        if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
        if(count(DISTINCT [email]) > 1, 'email', NULL),
        if(count(DISTINCT [region_id]) > 1, 'region_id', NULL),
        if(count(DISTINCT [signup_date]) > 1, 'signup_date', NULL)
    ) AS differing_columns
    FROM customers GROUP BY ALL
    UNION ALL
    SELECT 'orders', order_id, modified_date, count(*), concat_ws(
        ', ',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL)
    )
    FROM headers GROUP BY ALL
    UNION ALL
    SELECT 'order_details', order_detail_id, modified_date, count(*), concat_ws(
        ', ',
        if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL)
    )
    FROM lines GROUP BY ALL
)
SELECT * FROM winners WHERE tied_versions > 1
