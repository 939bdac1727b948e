SELECT coalesce(u.sender, 'unknown') AS sender, column_name, count(*) AS n_rows,
    count(*) FILTER (cell IS NULL OR {{trim cell}} = '') AS n_missing, n_missing / n_rows AS missing_rate,
    CASE column_name
        WHEN 'lat' THEN 0.05 WHEN 'lon' THEN 0.05 WHEN 'unit_code' THEN 0.01 WHEN 'phone' THEN 0.6 ELSE 1
    END::DOUBLE AS max_rate,
    missing_rate > max_rate AS exceeded
FROM (SELECT DISTINCT * EXCLUDE (edited_at, received_at) FROM upload_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (upload_id, line_no))))
LEFT JOIN uploads u USING (upload_id)
GROUP BY 1, 2
