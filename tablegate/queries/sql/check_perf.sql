WITH sizes AS (
    SELECT count(*) AS n_rows, [coalesce(n, 0)::BIGINT FOR n IN [
        sum(strlen(region_name)), sum(strlen(state_name)), sum(strlen(state_code)), sum(strlen(town)),
        sum(strlen(unit_name)), sum(strlen(address)), sum(strlen(phone)), sum(strlen(unit_code)),
        sum(strlen(services)), sum(strlen(service_abbrs)), 8 * count(lat), 8 * count(lon),
        sum(strlen(serum_type)), sum(strlen(layer)), sum(strlen(source_path))
    ]] AS per_column
    FROM facilities
), rated AS (
    SELECT *, list_sum(per_column)::BIGINT AS n,
        CASE WHEN n > 2000 * 2 ** 20 THEN 'BLOCKER' WHEN n > 500 * 2 ** 20 THEN 'MINOR' ELSE 'INFO' END AS severity
    FROM sizes
)
SELECT 'total_bytes' AS rule_name, {{_channel}} AS channel, severity, n, NULL AS per_column FROM rated
UNION ALL SELECT 'column_bytes', 'info', 'INFO', list_max(per_column), per_column FROM sizes
UNION ALL SELECT 'shape', 'info', 'INFO', 15 * n_rows, NULL FROM sizes
UNION ALL SELECT 'many_rows', 'warning', 'MINOR', n_rows, NULL FROM sizes WHERE n_rows > 1000000
