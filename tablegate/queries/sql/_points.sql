SELECT lat, lon, min(row_id) AS id, count(*) AS n FROM ({{_located}}) GROUP BY ALL
