WITH counts AS (
    SELECT upload_id, count(*) AS n, count(*) FILTER (len(reasons) > 0) AS bad FROM ({{_admitted_lines}}) GROUP BY ALL
)
SELECT upload_id, coalesce(n, 0) AS n_rows, coalesce(bad, 0) AS n_bad,
    CASE
        WHEN file_name IS NULL THEN 'unlisted'
        WHEN n_rows = 0 THEN 'empty'
        WHEN expected_rows NOT IN (0, n_rows) THEN 'row_count'
        WHEN n_bad > 0 THEN 'bad_rows'
        ELSE 'imported'
    END AS decision,
    if(decision = 'imported', n_rows, 0) AS n_imported
FROM uploads FULL JOIN counts USING (upload_id)
