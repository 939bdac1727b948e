WITH a AS (FROM facilities_prior WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT row_id, {{km b}} AS distance_km, a.town IS DISTINCT FROM b.town AS town_changed
FROM a JOIN ({{_located}}) b USING (row_id) WHERE distance_km > 1
