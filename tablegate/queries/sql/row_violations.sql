WITH subject AS ({{_release_subject}})
SELECT unnest(ids) AS row_id, check_name, rule_name, channel, severity
FROM ({{_content_findings}})
WHERE rule_name NOT IN (
    'code_special', 'phone_empty', 'missing_lat', 'missing_lon', 'missing_unit_code', 'repeated_points')
