SELECT order_detail_id, order_id, modified_date AS line_time
FROM typed_order_details AS lines
WHERE NOT is_incoming AND modified_date IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM typed_orders AS headers
    WHERE NOT headers.is_incoming
        AND headers.order_id = lines.order_id
        AND abs(epoch_us(headers.modified_date) - epoch_us(lines.modified_date)) <= epoch_us(INTERVAL 168 HOURS)
)
