SELECT
    file_id,
    line_no,
    try_cast(regexp_extract(customer_id, '^[ \t\r\n]*([+-]?\d+)[ \t\r\n]*$', 1) AS BIGINT) AS customer_id,
    first_name,
    last_name,
    nullif(trim(email, ' '), '') AS email,
    try_cast(regexp_extract(region_id, '^[ \t\r\n]*([+-]?\d+)[ \t\r\n]*$', 1) AS BIGINT) AS region_id,
    try_cast(regexp_extract(signup_date, '(?s)^[ \t\r\n]*(\d{4}-\d\d-\d\d)([ T].*|[ \t\r\n]*)$', 1) AS DATE)
        AS signup_date,
    try_cast(regexp_extract(
        modified_date, '^[ \t\r\n]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[ \t\r\n]*$', 1
    ) AS TIMESTAMP) AS modified_date
FROM (
    SELECT
        file_id,
        line_no,
        nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
        nullif(fields[list_position(names, 'first_name')], '') AS first_name,
        nullif(fields[list_position(names, 'last_name')], '') AS last_name,
        nullif(fields[list_position(names, 'email')], '') AS email,
        nullif(fields[list_position(names, 'region_id')], '') AS region_id,
        nullif(fields[list_position(names, 'signup_date')], '') AS signup_date,
        nullif(fields[list_position(names, 'modified_date')], '') AS modified_date
    FROM delivered_records
    WHERE source_object = 'crm_customers.csv' AND problem IS NULL
)
