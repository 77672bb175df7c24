-- Each file's column names by position, and its layout: the same without empty and repeated names.
SELECT *, list_filter(names, lambda name, place: name <> '' AND list_position(names, name) = place) AS layout
FROM (
    SELECT file_id, source_object, [lower(trim(field, ' ')) FOR field IN fields] AS names
    FROM delivered_lines
    WHERE is_header
)
