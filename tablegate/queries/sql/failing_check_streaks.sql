WITH runs AS (
    SELECT *, count(*) FILTER (passed) OVER series AS passes, row_number() OVER series AS k,
        lead(run_at) OVER series AS next_at
    FROM ({{_outcomes}}) WINDOW series AS (PARTITION BY dataset, check_name ORDER BY run_at, report_id)
)
SELECT dataset, check_name, arg_min(report_id, k) AS first_report_id, min(run_at) AS started_at,
    count(*) AS n_runs, arg_max_null(next_at, k) AS recovered_at
FROM runs WHERE NOT passed GROUP BY dataset, check_name, passes
