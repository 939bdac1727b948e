WITH holders AS (
    SELECT count(*) AS n_all, count(unit_code) AS n FROM facilities GROUP BY {{squeeze unit_code}}
), totals AS (
    SELECT sum(n_all) AS n_rows, coalesce(sum(n), 0) AS keyed,
        coalesce(sum(n) FILTER (n > 1), 0) AS repeated, count(*) FILTER (n > 1) AS n_repeated_keys
    FROM holders
)
SELECT CASE WHEN repeated > 0 THEN 'key_repeated' WHEN keyed > 0 THEN 'key_unique' ELSE 'key_empty' END AS rule_name,
    if(repeated > 0, 'error', 'info') AS channel,
    {{_repeat_severity}} AS severity,
    if(repeated > 0, repeated, keyed)::BIGINT AS n,
    n_repeated_keys,
    if(repeated > 0, 100 * repeated / n_rows, 0) AS repeated_percent
FROM totals
