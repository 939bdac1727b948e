WITH subject AS (FROM facilities), holders AS (
    SELECT column_name, {{squeeze cell}} AS key, count(*) AS n_all, count(cell) AS n, min(row_id) AS first_id
    FROM ({{_cells}}) GROUP BY ALL
), totals AS (
    SELECT column_name, sum(n_all) AS n_rows, sum(n)::BIGINT AS n_values, count(key) AS n_keys,
        coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS repeated,
        coalesce(list(key ORDER BY n DESC, first_id) FILTER (n > 1), [])[:10] AS top_keys,
        coalesce(list(n ORDER BY n DESC, first_id) FILTER (n > 1), [])[:10] AS top_counts
    FROM holders GROUP BY column_name
)
SELECT column_name, n_values, n_keys, repeated AS n_repeated_rows,
    CASE WHEN n_keys = 0 THEN 'empty' WHEN repeated = 0 THEN 'unique' ELSE 'repeated' END AS status,
    {{_repeat_severity}} AS severity, top_keys, top_counts
FROM totals
