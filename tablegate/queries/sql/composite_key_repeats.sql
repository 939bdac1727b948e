SELECT min(row_id) AS first_row_id, state_code, town, unit_name, count(*) AS n_rows, max(row_id) AS last_row_id
FROM facilities GROUP BY ALL HAVING n_rows > 1
