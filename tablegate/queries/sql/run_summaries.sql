WITH runs AS (
    SELECT report_id, len(results) AS n_checks, len([r FOR r IN results IF len(r.errors) = 0]) AS n_passed
    FROM ({{_reports}}) WHERE results IS NOT NULL
)
SELECT report_id, n_checks, n_passed, if(n_checks = 0, 0, n_passed / n_checks) AS pass_rate,
    n_passed = n_checks AS passed,
    count(*) FILTER (severity = 'BLOCKER') AS n_blocker,
    count(*) FILTER (severity = 'MAJOR') AS n_major,
    count(*) FILTER (severity = 'MINOR') AS n_minor,
    count(*) FILTER (severity = 'INFO') AS n_info,
    CASE
        WHEN n_blocker > 0 THEN 'BLOCKER' WHEN n_major > 0 THEN 'MAJOR'
        WHEN n_minor > 0 THEN 'MINOR' WHEN n_info > 0 THEN 'INFO'
    END AS worst_severity
FROM runs LEFT JOIN ({{load_run_findings}}) USING (report_id)
GROUP BY report_id, n_checks, n_passed
