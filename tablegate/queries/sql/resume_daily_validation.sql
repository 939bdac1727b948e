SELECT received_on, count(*) AS n_rows, count(*) FILTER (bad_code) AS n_bad_code,
    count(*) FILTER (bad_state) AS n_bad_state, count(*) FILTER (bad_location) AS n_bad_location,
    count(DISTINCT code_key) FILTER (received_on = first_on) AS n_new_codes
FROM (
    SELECT *, received_at::DATE AS received_on, min(received_on) OVER (PARTITION BY code_key) AS first_on
    FROM ({{_admitted_lines}})
) GROUP BY received_on
