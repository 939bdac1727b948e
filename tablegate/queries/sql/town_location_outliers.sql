WITH named AS (
    SELECT row_id, lat, lon, {{fold state_code}} AS state, {{fold town}} AS place
    FROM ({{_located}}) WHERE {{trim state_code}} != '' AND {{trim town}} != ''
), centres AS (
    SELECT state, place, median(lat) AS lat, median(lon) AS lon, count(*) AS n FROM named GROUP BY ALL
)
SELECT row_id, b.lat AS centre_lat, b.lon AS centre_lon, {{km b}} AS distance_km, n AS n_town_rows
FROM named a JOIN centres b USING (state, place) WHERE n >= 10 AND distance_km > 100
