WITH pairs AS (
    SELECT upload_id, names, types, lag(upload_id) OVER series AS previous_id,
        lag(names) OVER series AS old_names, lag(types) OVER series AS old_types
    FROM ({{_headers}}) WHERE sender IS NOT NULL AND header_fields IS NOT NULL
    WINDOW series AS (PARTITION BY sender ORDER BY received_at, upload_id)
)
SELECT upload_id, previous_id, names = old_names AS columns_match,
    list_sort([c FOR c IN names IF NOT list_contains(old_names, c)]) AS columns_added,
    list_sort([c FOR c IN old_names IF NOT list_contains(names, c)]) AS columns_removed,
    list_sort([c FOR c IN names IF list_contains(old_names, c)
        AND types[list_position(names, c)] IS DISTINCT FROM old_types[list_position(old_names, c)]]) AS types_changed
FROM pairs WHERE previous_id IS NOT NULL AND (NOT columns_match OR len(types_changed) > 0)
