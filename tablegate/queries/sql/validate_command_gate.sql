WITH runs(run_name, skipped, strict) AS (
    VALUES
        ('full', [], false),
        ('quick', ['perf', 'reproducibility'], false),
        ('light', ['constraints', 'vocab', 'coherence', 'geospatial', 'uniqueness', 'reproducibility'], false),
        ('light_strict', ['constraints', 'vocab', 'coherence', 'geospatial', 'uniqueness', 'reproducibility'], true)
)
SELECT run_name, (SELECT count(*) FROM facilities) AS n_rows,
    count(DISTINCT check_name) AS n_checks,
    count(DISTINCT check_name) FILTER (check_passed) AS n_passed,
    count(*) FILTER (channel = 'error') AS n_errors,
    count(*) FILTER (channel = 'warning') AS n_warnings,
    count(*) FILTER (channel = 'info') AS n_info,
    count(*) FILTER (channel = 'error' AND severity = 'BLOCKER') AS n_blocker,
    count(*) FILTER (channel = 'error' AND severity = 'MAJOR') AS n_major,
    count(*) FILTER (channel = 'error' AND severity = 'MINOR') AS n_minor,
    CASE WHEN n_errors > 0 THEN 2 WHEN strict AND n_warnings > 0 THEN 1 ELSE 0 END AS exit_code
FROM runs JOIN ({{validate_release}}) ON NOT list_contains(skipped, check_name)
GROUP BY run_name, strict
