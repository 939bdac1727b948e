WITH judged AS (
    SELECT *, CASE
        WHEN check_name = 'reproducibility' THEN NULL
        WHEN check_name IN ('geospatial', 'vocab') AND severity = 'MAJOR' THEN 'MINOR'
        WHEN check_name = 'uniqueness' AND severity = 'MINOR' THEN 'MAJOR'
        ELSE severity
    END AS final
    FROM ({{load_run_findings}})
)
SELECT report_id,
    count(*) FILTER (channel = 'error') = 0 AS passes_by_channel,
    count(*) FILTER (severity IN ('BLOCKER', 'MAJOR')) = 0 AS passes_by_severity,
    count(*) FILTER (final != severity) AS n_overridden,
    count(*) FILTER (final IN ('BLOCKER', 'MAJOR')) = 0 AS passes_with_overrides
FROM ({{_reports}}) LEFT JOIN judged USING (report_id)
WHERE results IS NOT NULL GROUP BY report_id
