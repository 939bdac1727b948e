SELECT dataset, category AS check_name, report_id, run_at,
    sum(len(errors))::BIGINT AS n_errors, sum(len(warnings))::BIGINT AS n_warnings, n_errors = 0 AS passed
FROM ({{_results}}) WHERE category IS NOT NULL GROUP BY dataset, category, report_id, run_at
