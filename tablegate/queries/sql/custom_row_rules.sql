WITH failures AS (
    SELECT 'reachable' AS rule_name, 'MINOR' AS severity, row_id FROM facilities
    WHERE {{squeeze concat(phone, address)}} = ''
    UNION ALL
    SELECT 'serum_has_service', 'MAJOR', row_id FROM facilities WHERE serum_type IS NOT NULL AND services IS NULL
    UNION ALL
    SELECT 'layer_in_path', 'INFO', row_id FROM facilities WHERE contains(source_path, layer) IS NOT TRUE
)
SELECT rule_name, severity, count(*) AS n, list(row_id ORDER BY row_id)[:100] AS sample_ids
FROM failures GROUP BY ALL
