SELECT {{squeeze unit_code}} AS code_key, count(*) AS n_lines, count(DISTINCT upload_id) AS n_uploads,
    min(received_at) AS first_seen_at, list(received_at ORDER BY received_at)[2] AS repeated_at
FROM ({{_lines}}) WHERE unit_code IS NOT NULL GROUP BY code_key HAVING n_lines > 1
