WITH keyed AS (
    SELECT row_id, {{code unit_code}} AS code, lat, lon, lower({{trim unit_name}}) AS name FROM facilities
), links AS (
    SELECT row_id AS id_a, min(row_id) OVER (PARTITION BY code) AS id_b FROM keyed WHERE code IS NOT NULL
    UNION ALL
    SELECT row_id, min(row_id) OVER (PARTITION BY lat, lon, name)
    FROM keyed WHERE isfinite(lat) AND isfinite(lon) AND name != ''
)
SELECT row_id, coalesce(root, row_id) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM facilities LEFT JOIN ({{_components}}) ON id = row_id
