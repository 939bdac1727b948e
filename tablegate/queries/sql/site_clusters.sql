WITH links AS ({{nearby_point_pairs}})
SELECT coalesce(root, id) AS site_id, sum(n)::BIGINT AS n_rows, count(*) AS n_points
FROM ({{_points}}) LEFT JOIN ({{_components}}) USING (id) GROUP BY site_id HAVING n_rows > 1
