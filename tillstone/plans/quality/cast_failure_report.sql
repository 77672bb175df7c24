WITH counted AS (
    SELECT table_name, column_name, text, trim(text, E' \t\r\n') AS bare, count(raw_cells.table_name) AS copies
    FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE column_name IN ('signup_date', 'order_date', 'quantity', 'unit_price', 'modified_date')
    GROUP BY table_name, column_name, text
),
classed AS (
    SELECT
        *,
        CASE
            WHEN text IS NULL OR trim(text, ' ') = '' THEN 'missing'
            WHEN CASE column_name
                WHEN 'quantity' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS INTEGER) IS NOT NULL
                WHEN 'unit_price' THEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
                    AND try_cast(bare AS DECIMAL(10, 2)) IS NOT NULL
                WHEN 'modified_date' THEN try_cast(bare AS TIMESTAMP) IS NOT NULL
                    AND regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
                ELSE regexp_full_match(bare, '(?s)\d{4}-\d\d-\d\d([ T].*)?') AND try_cast(bare[:10] AS DATE) IS NOT NULL
            END THEN 'readable'
            ELSE 'unreadable'
        END AS outcome
    FROM counted
)
SELECT
    table_name,
    column_name,
    sum(if(outcome = 'missing', copies, 0))::BIGINT AS missing_count,
    sum(if(outcome = 'readable', copies, 0))::BIGINT AS readable_count,
    sum(if(outcome = 'unreadable', copies, 0))::BIGINT AS unreadable_count,
    first(text ORDER BY copies DESC, text) FILTER (outcome = 'unreadable') AS commonest_unreadable
FROM classed
GROUP BY table_name, column_name
