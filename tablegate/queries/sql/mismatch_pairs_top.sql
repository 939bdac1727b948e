WITH wrong AS (
    SELECT 'state_name_mismatch' AS rule_name, row_id, state_code, state_name AS found_value,
        [name FOR name IN accepted_names IF name IS NOT NULL][1] AS expected_value
    FROM facilities LEFT JOIN state_names USING (state_code)
    WHERE state_code IS NOT NULL AND state_name IS NOT NULL AND list_contains(accepted_names, state_name) IS NOT TRUE
    UNION ALL
    SELECT 'region_mismatch', row_id, state_code, region_name, region
    FROM facilities JOIN ({{_regions}}) USING (state_code) WHERE region_name != region
)
SELECT rule_name,
    row_number() OVER (PARTITION BY rule_name ORDER BY count(*) DESC, min(row_id))::INTEGER AS place,
    state_code, found_value, expected_value, count(*) AS n
FROM wrong GROUP BY rule_name, state_code, found_value, expected_value QUALIFY place <= 10
