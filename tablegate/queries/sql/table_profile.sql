WITH subject AS (
    SELECT 'facilities' AS table_name, * FROM facilities
    UNION ALL BY NAME
    SELECT 'facilities_prior' AS table_name, * FROM facilities_prior
)
SELECT table_name, column_name, 'string' AS data_type, count(*) AS n_rows,
    count(*) - count(cell) AS n_missing, 100 * n_missing / n_rows AS missing_percent,
    count(DISTINCT cell) AS n_distinct,
    min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
    coalesce(sum(strlen(cell)), 0)::BIGINT AS n_bytes
FROM ({{_cells}}) WHERE (table_name, column_name) != ('facilities_prior', 'address')
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'double', count(*), count(*) - count({{given v}}) AS n_missing,
    100 * n_missing / count(*), count(DISTINCT {{given v}}), NULL, NULL, 8 * count(v)
FROM subject UNPIVOT INCLUDE NULLS (v FOR column_name IN (lat, lon))
GROUP BY table_name, column_name
