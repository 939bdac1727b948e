SELECT if(f.lat = 0, 0, f.lat) AS lat, if(f.lon = 0, 0, f.lon) AS lon, count(*) AS n_rows,
    min(row_id) AS first_row_id, count(DISTINCT {{squeeze unit_code}}) AS n_codes,
    row_number() OVER (ORDER BY f.lat, f.lon) <= 10 AS in_report
FROM facilities f WHERE NOT isnan(f.lat) AND NOT isnan(f.lon) GROUP BY f.lat, f.lon HAVING n_rows > 1
