-- Every report, with its results if it is readable and null otherwise.
SELECT * EXCLUDE (document), CASE WHEN json_type(document, '$.results') = 'ARRAY' THEN [
    {
        category: r.category,
        errors: coalesce([f FOR f IN r.errors IF f IS NOT NULL], []),
        warnings: coalesce([f FOR f IN r.warnings IF f IS NOT NULL], []),
        info: coalesce([f FOR f IN r.info IF f IS NOT NULL], [])
    }
    FOR r IN from_json(document -> 'results',
        '[{"category": "VARCHAR", "errors": ["JSON"], "warnings": ["JSON"], "info": ["JSON"]}]')
    IF r IS NOT NULL
] END AS results
FROM (
    -- DuckDB takes NaN and Infinity for numbers, which JSON does not.
    SELECT *, if(
        json_valid(report_json)
            AND NOT regexp_matches(regexp_replace(report_json, '"(\\.|[^"\\])*"', '', 'g'), 'NaN|Inf'),
        report_json, NULL
    )::JSON AS document
    FROM run_reports
)
