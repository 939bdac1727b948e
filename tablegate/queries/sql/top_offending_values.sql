WITH subject AS ({{_release_subject}}), blamed AS (
    SELECT row_id, 'vocab' AS check_name, 'vocab_' || column_name AS rule_name, bare AS value
    FROM ({{_vocabulary_cells}}) WHERE invalid
    UNION ALL
    SELECT row_id, check_name, rule_name, CASE rule_name
        WHEN 'code_format' THEN unit_code
        WHEN 'phone_format' THEN {{trim phone}}
        WHEN 'state_name_mismatch' THEN state_code || ' -> ' || state_name
        WHEN 'region_mismatch' THEN state_code || ' -> ' || region_name
    END AS value
    FROM ({{row_violations}}) JOIN facilities USING (row_id) WHERE value IS NOT NULL
)
SELECT check_name, rule_name,
    row_number() OVER (PARTITION BY rule_name ORDER BY count(*) DESC, min(row_id))::INTEGER AS place,
    value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY rule_name) AS share
FROM blamed GROUP BY check_name, rule_name, value QUALIFY place <= 10
