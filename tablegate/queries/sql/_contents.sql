-- How often each upload holds each row.
SELECT upload_id, list_value(*COLUMNS(* EXCLUDE (upload_id, line_no))) AS content, count(*) AS n
FROM (SELECT DISTINCT * EXCLUDE (edited_at, received_at) FROM upload_rows) GROUP BY ALL
