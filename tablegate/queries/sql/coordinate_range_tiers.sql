WITH points AS (
    SELECT row_id, {{given lat}} AS y, {{given lon}} AS x, x BETWEEN -34 AND 6 AND y BETWEEN -74 AND -34 AS swapped
    FROM facilities
)
SELECT row_id,
    CASE
        WHEN y IS NULL AND x IS NULL THEN 'absent'
        WHEN y IS NULL OR x IS NULL THEN 'half'
        WHEN abs(y) > 90 OR abs(x) > 180 THEN 'impossible'
        ELSE 'implausible'
    END AS tier,
    y < -34 OR y > 6 AS lat_outside, x < -74 OR x > -34 AS lon_outside,
    if(swapped, x, NULL) AS repaired_lat, if(swapped, y, NULL) AS repaired_lon
FROM points WHERE (lat_outside OR lon_outside) IS NOT FALSE
