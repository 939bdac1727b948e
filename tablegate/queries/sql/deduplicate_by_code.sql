WITH subject AS (FROM facilities), gaps AS (
    SELECT row_id, count(*) FILTER (coalesce({{trim cell}}, '') = '') AS n FROM ({{_cells}}) GROUP BY row_id
), rated AS (
    SELECT row_id, {{code unit_code}} AS code_key, unit_name,
        (n + 2 - list_count([{{given lat}}, {{given lon}}]))::INTEGER AS n_missing
    FROM facilities JOIN gaps USING (row_id)
)
SELECT *, 1::BIGINT AS n_merged FROM rated WHERE code_key IS NULL
UNION ALL
SELECT *, count(*) OVER (PARTITION BY code_key) FROM rated WHERE code_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code_key ORDER BY n_missing, row_id) = 1
