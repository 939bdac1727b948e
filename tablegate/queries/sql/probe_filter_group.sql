SELECT state_code, count(*) AS n_rows,
    count(*) FILTER (region_name = (SELECT region_name FROM facilities ORDER BY row_id LIMIT 1)) AS n_in_region
FROM facilities WHERE state_code IS NOT NULL GROUP BY state_code
