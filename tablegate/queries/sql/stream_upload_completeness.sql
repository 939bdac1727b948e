WITH arrived AS (
    SELECT upload_id, list(received_at ORDER BY received_at) AS times FROM ({{_lines}}) GROUP BY upload_id
)
SELECT upload_id, coalesce(len(times), 0) AS n_rows,
    CASE
        WHEN file_name IS NULL THEN 'unlisted'
        WHEN coalesce(expected_rows, 0) <= 0 THEN 'undeclared'
        WHEN n_rows < expected_rows THEN 'short'
        WHEN n_rows > expected_rows THEN 'over'
        ELSE 'complete'
    END AS status,
    if(status IN ('over', 'complete'), times[expected_rows], NULL) AS reached_at
FROM uploads FULL JOIN arrived USING (upload_id)
