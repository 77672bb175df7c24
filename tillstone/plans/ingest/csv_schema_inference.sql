WITH cells AS (
    SELECT
        source_object,
        column_name,
        trim(nullif(fields[list_position(names, column_name)], ''), E' \t\r\n') AS text,
        regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
            AND try_cast(text AS TIMESTAMP) IS NOT NULL AS is_time
    FROM (SELECT *, unnest(layout) AS column_name FROM delivered_records WHERE problem IS NULL)
),
counts AS (
    SELECT
        source_object,
        column_name,
        count(text) AS value_count,
        count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?\d+')) AS whole_count,
        count(*) FILTER (regexp_full_match(text, '[+-]?\d+(\.\d+)?')) AS number_count,
        count(*) FILTER (is_time AND length(text) = 10) AS date_count,
        count(*) FILTER (is_time) AS timestamp_count
    FROM (SELECT DISTINCT source_object, unnest(layout) AS column_name FROM delivered_headers)
    LEFT JOIN cells USING (source_object, column_name)
    GROUP BY source_object, column_name
)
SELECT
    *,
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN whole_count THEN 'bigint'
        WHEN number_count THEN 'double'
        WHEN date_count THEN 'date'
        WHEN timestamp_count THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM counts
