-- For each upload_id of `subject`, the columns with padded text and those with special characters.
WITH cells AS (
    SELECT upload_id, column_name, cell FROM ({{_cells}})
    UNION ALL SELECT upload_id, 'lat', lat::VARCHAR FROM subject
    UNION ALL SELECT upload_id, 'lon', lon::VARCHAR FROM subject
)
SELECT upload_id, 'padded_text' AS rule_name, list_sort(list(DISTINCT column_name)) AS column_names
FROM cells WHERE cell != {{trim cell}} GROUP BY upload_id
UNION ALL
SELECT upload_id, 'special_characters', list_sort(list(DISTINCT column_name))
FROM cells WHERE regexp_matches(cell, '[\xA0\x{200B}\x{2013}\x{2014}]') GROUP BY upload_id
