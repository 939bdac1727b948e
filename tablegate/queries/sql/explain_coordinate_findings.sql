WITH given AS (
    SELECT {{given lat}} + 0 AS lat, {{given lon}} + 0 AS lon FROM facilities
), gaps AS (
    SELECT 'missing_coordinates' AS rule_name,
        count(*) - count(lat) AS n_missing_lat, count(*) - count(lon) AS n_missing_lon,
        100 * (n_missing_lat + n_missing_lon) / (2 * count(*)) AS missing_percent
    FROM given
), points AS (
    SELECT 'repeated_points' AS rule_name, count(*) AS n_locations,
        list(lat ORDER BY lat, lon)[:10] AS point_lats, list(lon ORDER BY lat, lon)[:10] AS point_lons,
        list(n_rows ORDER BY lat, lon)[:10] AS point_counts
    FROM (SELECT lat, lon, count(*) AS n_rows FROM given GROUP BY ALL)
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND n_rows > 1
)
SELECT rule_name, n,
    CASE WHEN rule_name = 'repeated_points' THEN []
        ELSE ids[:if(rule_name IN ('outliers', 'whole_degrees'), 30, 50)] END AS sample_ids,
    n_missing_lat, n_missing_lon, missing_percent, n_locations, point_lats, point_lons, point_counts
FROM ({{_release_content}}) LEFT JOIN gaps USING (rule_name) LEFT JOIN points USING (rule_name)
WHERE check_name = 'geospatial'
