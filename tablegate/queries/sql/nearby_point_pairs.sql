WITH points AS ({{_points}})
SELECT a.id AS id_a, b.id AS id_b, {{km b}} AS distance_km, a.n * b.n AS n_row_pairs
FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
WHERE distance_km <= 0.1 AND sign(b.id - a.id) = 1
