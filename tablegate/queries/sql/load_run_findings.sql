SELECT report_id, result_no, rtrim(list_name, 's') AS channel, finding_no, category AS check_name,
    finding ->> 'severity' AS severity, finding ->> 'message' AS message, finding ->> 'column' AS column_name,
    coalesce(list_count((finding -> 'row_indices')::BIGINT[]), 0)::INTEGER AS n_sample_rows
FROM (
    SELECT *, unnest(findings) AS finding, generate_subscripts(findings, 1)::INTEGER AS finding_no
    FROM ({{_results}}) UNPIVOT (findings FOR list_name IN (errors, warnings, info))
)
