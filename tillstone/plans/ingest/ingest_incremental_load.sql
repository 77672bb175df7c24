WITH settings AS (
    SELECT DISTINCT source_object, watermark_column
    FROM ingest_control
    WHERE is_active AND source_type = 'CSV' AND watermark_column IS NOT NULL
),
timed AS (
    SELECT source_object, watermark_column, delivery_date, try_cast(regexp_extract(
        text, '^[ \t\r\n]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[ \t\r\n]*$', 1
    ) AS TIMESTAMP) AS changed_at
    FROM (
        SELECT *, fields[list_position(names, nullif(lower(trim(watermark_column, ' ')), ''))] AS text
        FROM settings JOIN delivered_records USING (source_object)
        WHERE problem IS NULL
    )
),
runs AS (
    SELECT
        *,
        max(latest) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before,
        max(latest) OVER (so_far ROWS UNBOUNDED PRECEDING) AS high_water_mark
    FROM (
        SELECT source_object, watermark_column, delivery_date, max(changed_at) AS latest
        FROM (SELECT DISTINCT settings.*, delivery_date FROM settings JOIN source_files USING (source_object))
        LEFT JOIN timed USING (source_object, watermark_column, delivery_date)
        GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY source_object, watermark_column ORDER BY delivery_date)
)
SELECT
    source_object,
    watermark_column,
    delivery_date,
    count(changed_at) FILTER (mark_before IS NULL OR changed_at > mark_before) AS appended_rows,
    count(timed.source_object) - appended_rows AS skipped_rows,
    high_water_mark
FROM runs LEFT JOIN timed USING (source_object, watermark_column, delivery_date)
GROUP BY source_object, watermark_column, delivery_date, high_water_mark
