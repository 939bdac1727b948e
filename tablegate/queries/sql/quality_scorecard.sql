SELECT scope, area, count(*) AS n_rows, count(*) FILTER (bad_code) AS n_bad_code,
    count(*) FILTER (bad_state) AS n_bad_state, count(*) FILTER (bad_location) AS n_bad_location,
    count(*) FILTER (len(reasons) = 0) / count(*) AS clean_rate
FROM (
    SELECT a.*, unnest(['state', 'region', 'all']) AS scope,
        unnest([coalesce(known_state, 'unknown'), coalesce(region, 'unknown'), 'all']) AS area
    FROM ({{_admitted_release}}) a LEFT JOIN ({{_regions}}) r ON r.state_code = known_state
) GROUP BY scope, area
