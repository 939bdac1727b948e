WITH fields AS ({{_header_fields}}), compared AS (
    SELECT h.upload_id, s.*, f.field_name, f.field_type, (
        SELECT arg_min(a.field_name, list_position(s.aliases, a.field_name))
        FROM fields a WHERE a.upload_id = h.upload_id
    ) AS best_alias
    FROM headers h, column_specs s
    LEFT JOIN LATERAL (FROM fields WHERE upload_id = h.upload_id AND field_name = s.column_name) f ON true
)
SELECT upload_id, 'type_differs' AS rule_name, column_name, 'warning' AS channel, 'MINOR' AS severity, field_type AS detail
FROM compared
WHERE field_name IS NOT NULL AND list_contains(CASE expected_type
    WHEN 'string' THEN ['object', 'string']
    WHEN 'float' THEN ['float64', 'float32', 'float']
    WHEN 'int' THEN ['int64', 'int32', 'int']
    ELSE [expected_type]
END, field_type) IS NOT TRUE
UNION ALL
SELECT upload_id, 'found_by_alias', column_name, 'info', 'INFO', best_alias
FROM compared WHERE field_name IS NULL AND best_alias IS NOT NULL
UNION ALL
SELECT upload_id, if(is_required, 'required_absent', 'optional_absent'), column_name,
    if(is_required, 'error', 'info'), if(is_required, 'BLOCKER', 'INFO'), NULL
FROM compared WHERE field_name IS NULL AND best_alias IS NULL
UNION ALL
SELECT upload_id, 'unexpected_columns', '', 'info', 'INFO', string_agg(field_name, ',' ORDER BY field_name)
FROM fields
ANTI JOIN (SELECT unnest(list_append(aliases, column_name)) AS field_name FROM column_specs) USING (field_name)
GROUP BY upload_id
