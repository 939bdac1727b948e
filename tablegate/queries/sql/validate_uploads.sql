WITH subject AS (SELECT *, line_no AS row_id FROM ({{_lines}}))
SELECT upload_id, check_name, rule_name, channel, severity, n,
    bool_and(channel != 'error') OVER (PARTITION BY upload_id) AS upload_passed
FROM ({{_content_findings}})
