WITH subject AS (
    SELECT true AS is_prior, * FROM facilities_prior
    UNION ALL BY NAME
    SELECT false AS is_prior, * FROM facilities
), cells AS (
    SELECT is_prior, column_name, {{trim cell}} AS text, NULL::DOUBLE AS number
    FROM ({{_cells}}) WHERE column_name != 'address'
    UNION ALL
    SELECT is_prior, column_name, NULL, {{given cell}}
    FROM subject UNPIVOT INCLUDE NULLS (cell FOR column_name IN (lat, lon))
), totals AS (
    SELECT column_name, count(*) AS n_rows, count(text) + count(number) AS n_values,
        if(count(*) FILTER (isfinite(number)) >= 10,
            quantile_cont(number, [0.25, 0.75]) FILTER (isfinite(number)), NULL) AS q
    FROM cells WHERE is_prior GROUP BY ALL
), common AS (
    SELECT column_name, text, count(*) AS n, n_values
    FROM cells JOIN totals USING (column_name) WHERE is_prior AND text IS NOT NULL
    GROUP BY ALL HAVING n > 1 AND 500 * n >= n_values
), lists AS (
    SELECT column_name, list(text ORDER BY text) AS allowed
    FROM common GROUP BY column_name, n_values HAVING 100 * sum(n) >= 95 * n_values
), drafted AS (
    SELECT column_name, if(column_name IN ('lat', 'lon'), 'float', 'string') AS expected_type,
        ((100 * (n_rows - n_values) + n_rows - 1) // n_rows)::INTEGER AS max_null_percent, allowed,
        q[1] - 3 * (q[2] - q[1]) AS lower_bound, q[2] + 3 * (q[2] - q[1]) AS upper_bound
    FROM totals LEFT JOIN lists USING (column_name)
)
SELECT drafted.*,
    count(*) FILTER (NOT list_contains(allowed, text) OR number < lower_bound OR number > upper_bound)
        AS n_outside,
    100 * (count(is_prior) - count(text) - count(number)) > min(max_null_percent) * count(is_prior)
        AS too_many_nulls
FROM drafted LEFT JOIN (FROM cells WHERE NOT is_prior) USING (column_name)
GROUP BY ALL
