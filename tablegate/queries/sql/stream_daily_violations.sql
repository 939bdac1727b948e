SELECT edited_at::DATE AS edited_on, count(*) FILTER (NOT late) AS n_rows, count(*) FILTER (late) AS n_late,
    count(*) FILTER (NOT late AND bad_code) AS n_bad_code,
    count(*) FILTER (NOT late AND bad_state) AS n_bad_state,
    count(*) FILTER (NOT late AND bad_location) AS n_bad_location
FROM (SELECT *, received_at - edited_at > INTERVAL 168 HOURS AS late FROM ({{_admitted_lines}}))
WHERE edited_at IS NOT NULL GROUP BY edited_on
