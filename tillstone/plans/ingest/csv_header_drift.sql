WITH named AS (SELECT * FROM delivered_headers WHERE len(layout) > 0),
compared AS (
    SELECT *
    FROM named
    JOIN (
        SELECT source_object, layout AS usual
        FROM named
        GROUP BY source_object, layout
        QUALIFY row_number() OVER (PARTITION BY source_object ORDER BY count(*) DESC, min(file_id)) = 1
    ) USING (source_object)
)
SELECT file_id, source_object, 'added' AS drift, column_name
FROM (SELECT *, unnest(layout) AS column_name FROM compared)
WHERE NOT list_contains(usual, column_name)
UNION ALL
SELECT file_id, source_object, 'missing', column_name
FROM (SELECT *, unnest(usual) AS column_name FROM compared)
WHERE NOT list_contains(layout, column_name)
UNION ALL
SELECT file_id, source_object, 'reordered', NULL
FROM compared
WHERE layout <> usual AND list_sort(layout) = list_sort(usual)
