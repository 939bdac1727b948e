-- Each row of `subject` (upload_id, row_id, the register's columns, y, x) with each rule it meets.
WITH marked AS (
    SELECT s.*, n.accepted_names, r.region,
        lat IS NULL OR coalesce(isnan(y), false) AS no_lat,
        lon IS NULL OR coalesce(isnan(x), false) AS no_lon,
        unit_code IN ('Not informed', 'Not informed1-4') AS special,
        translate(unit_code, chr(9) || chr(10) || ' ', '') AS packed,
        count(*) OVER (PARTITION BY upload_id, y, x) AS on_point,
        count(unit_code) OVER (PARTITION BY upload_id, {{squeeze unit_code}}) AS on_key
    FROM subject s
    LEFT JOIN state_names n USING (state_code)
    LEFT JOIN ({{_regions}}) r USING (state_code)
), coordinates AS (
    SELECT * FROM subject UNPIVOT (v FOR axis IN (y, x)) WHERE NOT isnan(v)
), quartiles AS (
    SELECT upload_id, axis, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM coordinates GROUP BY ALL HAVING count(*) >= 10
)
SELECT upload_id, row_id, rule_name FROM (
    SELECT upload_id, row_id,
        lat IS NOT NULL AND y IS NULL AS non_numeric_lat,
        lon IS NOT NULL AND x IS NULL AS non_numeric_lon,
        special AS code_special,
        NOT special AND NOT regexp_full_match({{trim packed}}, '\p{Nd}{7}') AS code_format,
        coalesce({{trim phone}}, '') = '' AS phone_empty,
        NOT phone_empty AND NOT regexp_full_match({{trim phone}},
            '\(?\p{Nd}{2}\)?[\t-\r\x85\pZ]?\p{Nd}{4,5}-?\p{Nd}{4}') AS phone_format,
        no_lat AS missing_lat,
        no_lon AS missing_lon,
        unit_code IS NULL AS missing_unit_code,
        state_code IS NOT NULL AND state_name IS NOT NULL
            AND list_contains(accepted_names, state_name) IS NOT TRUE AS state_name_mismatch,
        region_name != region AS region_mismatch,
        len({{items services}}) != len({{items service_abbrs}}) AS list_lengths,
        no_lat OR no_lon AS missing_coordinates,
        NOT missing_coordinates AND ({{_in_box}}) IS NOT TRUE AS out_of_bounds,
        NOT isnan(y) AND NOT isnan(x) AND on_point > 1 AS repeated_points,
        isfinite(y) AND isfinite(x) AND y = floor(y) AND x = floor(x) AS whole_degrees,
        on_key > 1 AS key_repeated
    FROM marked
) UNPIVOT (met FOR rule_name IN (COLUMNS(* EXCLUDE (upload_id, row_id))))
WHERE met
UNION ALL
SELECT upload_id, row_id, 'vocab_' || column_name FROM ({{_vocabulary_cells}}) WHERE invalid
UNION ALL
SELECT DISTINCT upload_id, row_id, 'outliers' FROM coordinates JOIN quartiles USING (upload_id, axis)
WHERE isfinite(q3 - q1) AND (v < q1 - 3 * (q3 - q1) OR v > q3 + 3 * (q3 - q1))
