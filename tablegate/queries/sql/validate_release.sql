WITH headers AS (
    SELECT 0 AS upload_id, list({
        field_name: column_name, field_type: if(column_type = 'DOUBLE', 'float64', 'string')
    }) AS header_fields
    FROM (DESCRIBE facilities) WHERE column_name != 'row_id'
), findings AS (
    SELECT check_name, rule_name, channel, severity, n FROM ({{_release_content}}) WHERE check_name != 'uniqueness'
    UNION ALL SELECT 'uniqueness', rule_name, channel, severity, n FROM ({{check_uniqueness}})
    UNION ALL SELECT 'schema', rule_name || ':' || column_name, channel, severity, 1 FROM ({{_header_findings}})
    UNION ALL SELECT 'reproducibility', * FROM ({{_reproducibility_findings}})
    UNION ALL SELECT 'perf', rule_name, channel, severity, n FROM ({{check_perf}})
)
SELECT check_name, coalesce(rule_name, 'none') AS rule_name, channel, severity, coalesce(n, 0) AS n,
    count(*) FILTER (channel = 'error') OVER (PARTITION BY check_name) = 0 AS check_passed,
    count(*) FILTER (channel = 'error') OVER () = 0 AS run_passed
FROM unnest([
    'schema', 'parsing', 'constraints', 'vocab', 'coherence', 'geospatial', 'uniqueness', 'reproducibility', 'perf'
]) checks(check_name)
LEFT JOIN findings USING (check_name)
