-- The findings of the six content checks for each upload_id of `subject`.
WITH counted AS (
    SELECT upload_id, rule_name, count(*) AS n, list(row_id ORDER BY row_id) AS ids
    FROM ({{_hits}}) GROUP BY ALL
), sizes AS (
    SELECT upload_id, count(*) AS n_rows, count(unit_code) AS n_keyed FROM subject GROUP BY ALL
), measures AS (
    FROM counted
    UNION ALL
    SELECT upload_id, if(n_keyed = 0, 'key_empty', 'key_unique'), n_keyed, []
    FROM sizes ANTI JOIN (FROM counted WHERE rule_name = 'key_repeated') USING (upload_id)
    UNION ALL
    SELECT upload_id, rule_name, len(column_names), [] FROM ({{_flawed_columns}})
), rules(rule_name, check_name, channel, severity) AS (
    VALUES
        ('padded_text', 'parsing', 'warning', 'MINOR'),
        ('special_characters', 'parsing', 'info', 'INFO'),
        ('non_numeric_lat', 'parsing', 'error', 'MAJOR'),
        ('non_numeric_lon', 'parsing', 'error', 'MAJOR'),
        ('code_special', 'constraints', 'info', 'INFO'),
        ('code_format', 'constraints', 'error', 'MAJOR'),
        ('phone_empty', 'constraints', 'info', 'INFO'),
        ('phone_format', 'constraints', 'warning', 'MINOR'),
        ('missing_lat', 'constraints', 'info', 'INFO'),
        ('missing_lon', 'constraints', 'info', 'INFO'),
        ('missing_unit_code', 'constraints', 'info', 'INFO'),
        ('state_name_mismatch', 'coherence', 'error', 'MAJOR'),
        ('region_mismatch', 'coherence', 'error', 'MAJOR'),
        ('list_lengths', 'coherence', 'warning', 'MINOR'),
        ('missing_coordinates', 'geospatial', 'warning', 'MINOR'),
        ('out_of_bounds', 'geospatial', 'error', 'MINOR'),
        ('repeated_points', 'geospatial', 'info', 'INFO'),
        ('whole_degrees', 'geospatial', 'error', 'MINOR'),
        ('outliers', 'geospatial', 'warning', 'MINOR'),
        ('key_repeated', 'uniqueness', 'error', 'MINOR'),
        ('key_unique', 'uniqueness', 'info', 'INFO'),
        ('key_empty', 'uniqueness', 'info', 'INFO')
    UNION ALL
    SELECT 'vocab_' || column_name, 'vocab', {{_channel}}, severity FROM vocabularies
)
SELECT upload_id, check_name, rule_name, channel, n, n_rows, ids,
    CASE
        WHEN rule_name = 'missing_coordinates' AND 20 * n > n_rows THEN 'MAJOR'
        WHEN rule_name = 'out_of_bounds' AND n > 10 THEN 'MAJOR'
        WHEN rule_name = 'key_repeated' AND 20 * n > n_rows THEN 'BLOCKER'
        WHEN rule_name = 'key_repeated' AND 100 * n > n_rows THEN 'MAJOR'
        ELSE severity
    END AS severity
FROM measures JOIN sizes USING (upload_id) JOIN rules USING (rule_name)
WHERE CASE
    WHEN rule_name IN ('missing_lat', 'missing_lon') THEN 20 * n > n_rows
    WHEN rule_name = 'missing_unit_code' THEN 100 * n > n_rows
    ELSE true
END
