SELECT (round(lat::VARCHAR::DECIMAL(30, 24), 6) * 1000000)::BIGINT AS lat_e6,
    (round(lon::VARCHAR::DECIMAL(30, 24), 6) * 1000000)::BIGINT AS lon_e6,
    count(*) AS n_rows, count(DISTINCT (lat, lon)) AS n_exact_points, min(row_id) AS first_row_id
FROM ({{_located}}) GROUP BY ALL HAVING n_rows > 1
