SELECT row_id, coalesce(a.serum_type, {{trim f.serum_type}}) AS canonical, a.serum_type IS NOT NULL AS aliased,
    CASE
        WHEN canonical IS NULL THEN 'missing'
        WHEN list_contains(v.allowed, canonical) THEN 'listed'
        WHEN regexp_full_match(canonical, 'SA[A-Z]{1,3}(/SA[A-Z]{1,3})?') THEN 'pattern'
        ELSE 'invalid'
    END AS verdict
FROM facilities f
LEFT JOIN serum_aliases a ON a.long_name = lower({{trim f.serum_type}})
LEFT JOIN vocabularies v ON v.column_name = 'serum_type'
