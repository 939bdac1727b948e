WITH subject AS (
    SELECT 'facilities' AS upload_id, * EXCLUDE (row_id) REPLACE (lat::VARCHAR AS lat, lon::VARCHAR AS lon)
    FROM facilities
    UNION ALL
    SELECT 'upload_rows', * EXCLUDE (upload_id, line_no, edited_at, received_at) FROM upload_rows
)
SELECT upload_id AS table_name, rule_name,
    if(rule_name = 'padded_text', 'warning', 'info') AS channel,
    if(rule_name = 'padded_text', 'MINOR', 'INFO') AS severity,
    len(column_names) AS n, column_names
FROM ({{_flawed_columns}})
UNION ALL
SELECT 'upload_rows', 'non_numeric_' || axis, 'error', 'MAJOR', count(*), [axis]
FROM upload_rows UNPIVOT (cell FOR axis IN (lat, lon))
WHERE {{number cell}} IS NULL GROUP BY axis
