WITH marked AS (
    SELECT *, lat AS y, lon AS x, translate(unit_code, chr(9) || chr(10) || ' ', '') AS packed,
        count(*) OVER (PARTITION BY state_code, town, unit_name) AS namesakes
    FROM facilities
), counts AS (
    SELECT count(*) AS n_rows,
        count(*) FILTER (unit_code NOT IN ('Not informed', 'Not informed1-4')
            AND NOT regexp_full_match({{trim packed}}, '\p{Nd}{6,8}')) AS code_format,
        count(*) FILTER ({{trim phone}} != 'Sem contato'
            AND NOT regexp_full_match(phone, '[\p{Nd}\t-\r\x85\pZ()/+-]*')) AS phone_format,
        count(*) FILTER ((length(unit_name) BETWEEN 5 AND 120) IS NOT TRUE) AS format_unit_name,
        count(*) - count(phone) AS missing_phone,
        count(*) - count(serum_type) AS missing_serum_type,
        count(*) FILTER (abs(len({{items services}}) - len({{items service_abbrs}})) > 1)
            AS list_lengths,
        count(*) FILTER (NOT isnan(y) AND NOT isnan(x)
            AND NOT (y BETWEEN -34 AND 6 AND x BETWEEN -74 AND -34)) AS out_of_bounds,
        count(*) FILTER (namesakes > 1) AS "key_repeated:state_code+town+unit_name"
    FROM marked
), rules(rule_name, check_name, channel, severity, above_share) AS (
    VALUES
        ('code_format', 'constraints', 'error', 'MAJOR', 0),
        ('phone_format', 'constraints', 'warning', 'MINOR', 0),
        ('format_unit_name', 'constraints', 'error', 'MAJOR', 0),
        ('missing_phone', 'constraints', 'info', 'INFO', 0.6),
        ('missing_serum_type', 'constraints', 'error', 'MAJOR', 0.25),
        ('list_lengths', 'coherence', 'warning', 'MINOR', 0),
        ('out_of_bounds', 'geospatial', 'error', 'MINOR', 0),
        ('key_repeated:state_code+town+unit_name', 'uniqueness', 'error', 'MAJOR', 0)
), findings AS (
    SELECT check_name, rule_name, channel,
        if(rule_name = 'out_of_bounds' AND n > 10, 'MAJOR', severity) AS severity, n
    FROM counts UNPIVOT (n FOR rule_name IN (COLUMNS(* EXCLUDE (n_rows))))
    JOIN rules USING (rule_name)
    WHERE n > above_share * n_rows
    UNION ALL
    -- The rules whose parameters the manifest leaves as they are.
    SELECT check_name, rule_name, channel, if(rule_name = 'whole_degrees', 'MAJOR', severity), n
    FROM ({{_release_content}}) ANTI JOIN rules USING (rule_name)
    WHERE check_name != 'parsing'
        AND rule_name NOT IN ('missing_lat', 'missing_lon', 'missing_unit_code')
)
SELECT *, bool_and(channel != 'error') OVER (PARTITION BY check_name) AS check_passed FROM findings
