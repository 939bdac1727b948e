WITH tidy AS (
    SELECT upload_id, line_no, y, x,
        nullif(nfc_normalize({{trim COLUMNS(* EXCLUDE (upload_id, line_no, edited_at, received_at, y, x))}}), '')
    FROM ({{_lines}})
)
SELECT * EXCLUDE (y, x) REPLACE ({{given y}} AS lat, {{given x}} AS lon),
    (tidy.lat IS NOT NULL AND y IS NULL)::INTEGER + (tidy.lon IS NOT NULL AND x IS NULL)::INTEGER AS n_unparsed
FROM tidy
