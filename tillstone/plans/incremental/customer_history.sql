WITH states AS (
    SELECT customer_id, modified_date AS valid_from, struct_pack(first_name, last_name, email, region_id) AS state
    FROM typed_customers
    WHERE customer_id IS NOT NULL AND modified_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, modified_date ORDER BY first_name, last_name, email, region_id
    ) = 1
),
starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    customer_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    state.*
FROM starts
