SELECT
    window_start,
    count(*) AS row_count,
    count(*) FILTER (is_faulty) AS faulty_rows,
    faulty_rows / row_count AS fault_share
FROM (
    SELECT
        time_bucket(INTERVAL 6 HOURS, modified_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        (quantity > 0 AND unit_price > 0 AND product_id IN (SELECT product_id FROM bronze_products)) IS NOT TRUE
            AS is_faulty
    FROM typed_order_details
    WHERE NOT is_incoming AND modified_date IS NOT NULL
)
GROUP BY window_start
