WITH expected AS (SELECT coalesce(list(column_name), []) AS wanted FROM column_specs), counts AS (
    SELECT upload_id, count(DISTINCT line_no) AS n FROM upload_rows GROUP BY upload_id
)
SELECT upload_id, coalesce(n, 0) AS n_rows, n_rows - nullif(expected_rows, 0) AS row_difference,
    CASE WHEN abs(row_difference) > 10 THEN 'MAJOR' WHEN row_difference != 0 THEN 'MINOR' END AS row_severity,
    list_sort([c FOR c IN wanted IF NOT list_contains(names, c)]) AS missing_columns,
    list_sort([c FOR c IN names IF NOT list_contains(wanted, c)]) AS extra_columns,
    row_severity IS NULL AND len(missing_columns) = 0 AS passed
FROM ({{_headers}}) LEFT JOIN counts USING (upload_id), expected
