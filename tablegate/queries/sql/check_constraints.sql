SELECT rule_name, channel, severity, n,
    ids[:CASE
        WHEN rule_name = 'code_format' THEN 50
        WHEN rule_name = 'phone_format' THEN 30
        WHEN rule_name IN ('code_special', 'phone_empty') THEN 20
        ELSE 0
    END] AS sample_ids
FROM ({{_release_content}}) WHERE check_name = 'constraints'
