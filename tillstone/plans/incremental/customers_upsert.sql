-- Applying the batches in order leaves the latest row of each id; on equal times, the one that was stored first.
SELECT *
FROM (
    SELECT *, NULL::INTEGER AS batch_no FROM silver_customers
    UNION ALL
    SELECT * EXCLUDE (is_incoming)
    FROM typed_customers
    WHERE is_incoming AND customer_id IS NOT NULL AND region_id IN (SELECT region_id FROM bronze_regions)
)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY modified_date DESC NULLS LAST, batch_no NULLS FIRST, first_name, last_name, email, region_id, signup_date
) = 1
