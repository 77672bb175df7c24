-- The full extract and the later deliveries with Silver's types. Unreadable text is null.
SELECT
    customer_id,
    first_name,
    last_name,
    nullif(trim(email, ' '), '') AS email,
    region_id,
    try_cast(regexp_extract(signup_date, '(?s)^[ \t\r\n]*(\d{4}-\d\d-\d\d)([ T].*|[ \t\r\n]*)$', 1) AS DATE)
        AS signup_date,
    try_cast(regexp_extract(
        modified_date, '^[ \t\r\n]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[ \t\r\n]*$', 1
    ) AS TIMESTAMP) AS modified_date,
    batch_no,
    is_incoming
FROM (
    SELECT *, false AS is_incoming FROM bronze_customers
    UNION ALL BY NAME
    SELECT *, true AS is_incoming FROM incoming_customers
)
