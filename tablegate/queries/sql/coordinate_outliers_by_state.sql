WITH cells AS (
    SELECT *, quantile_cont(coordinate, 0.25) OVER state AS q1, quantile_cont(coordinate, 0.75) OVER state AS q3
    FROM facilities UNPIVOT (coordinate FOR column_name IN (lat, lon))
    WHERE state_code IS NOT NULL AND isfinite(coordinate)
    WINDOW state AS (PARTITION BY state_code, column_name)
    QUALIFY count(*) OVER state >= 10
)
SELECT row_id, column_name, state_code, coordinate,
    q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM cells WHERE coordinate < lower_fence OR coordinate > upper_fence
