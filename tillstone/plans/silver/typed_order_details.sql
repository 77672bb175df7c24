-- The full extract and the later deliveries with Silver's types. Unreadable text is null.
SELECT
    order_detail_id,
    order_id,
    product_id,
    try_cast(regexp_extract(quantity, '^[ \t\r\n]*([+-]?\d+)[ \t\r\n]*$', 1) AS INTEGER) AS quantity,
    try_cast(regexp_extract(unit_price, '^[ \t\r\n]*([+-]?\d+(\.\d+)?)[ \t\r\n]*$', 1) AS DECIMAL(10, 2))
        AS unit_price,
    try_cast(regexp_extract(
        modified_date, '^[ \t\r\n]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[ \t\r\n]*$', 1
    ) AS TIMESTAMP) AS modified_date,
    batch_no,
    is_incoming
FROM (
    SELECT *, false AS is_incoming FROM bronze_order_details
    UNION ALL BY NAME
    SELECT *, true AS is_incoming FROM incoming_order_details
)
