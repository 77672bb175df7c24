-- Names are compared as lists of code points, because the built-in edit distance counts bytes.
WITH named AS (
    SELECT *, string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS name
    FROM silver_customers
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, if(a.name = b.name, 0, 1) AS edit_distance
FROM named AS a JOIN named AS b USING (region_id, signup_date)
WHERE a.customer_id < b.customer_id
    AND abs(len(a.name) - len(b.name)) <= 1
    AND list_bool_or([
        a.name[:head] = b.name[:head]
            AND a.name[head + if(len(a.name) < len(b.name), 1, 2):]
                = b.name[head + if(len(b.name) < len(a.name), 1, 2):]
        FOR head IN range(greatest(len(a.name), len(b.name)))
    ])
