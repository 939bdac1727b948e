WITH tidy AS (
    SELECT row_id, lat, lon, nullif(nfc_normalize(
        {{trim translate(COLUMNS(* EXCLUDE (row_id, lat, lon)), chr(160) || chr(8211) || chr(8212) || chr(8203), ' --')}}
    ), '')
    FROM facilities
), subject AS (
    SELECT 'before' AS stage, *, lat AS y, lon AS x FROM facilities
    UNION ALL BY NAME
    SELECT 'after' AS stage,
        * REPLACE (if(starts_with(unit_code, 'Not informed'), NULL, {{squeeze unit_code}}) AS unit_code),
        lon BETWEEN -33.75 AND 5.27 AND lat BETWEEN -73.99 AND -32.39
            AND NOT (lat BETWEEN -33.75 AND 5.27 AND lon BETWEEN -73.99 AND -32.39) AS swapped,
        if(swapped, lon, lat) AS y, if(swapped, lat, lon) AS x
    FROM tidy
), texts AS (
    SELECT stage, row_id, bool_or(cell != {{trim cell}}) AS padded_text,
        bool_or(regexp_matches(cell, '[\xA0\x{200B}\x{2013}\x{2014}]')) AS special_characters
    FROM ({{_cells}}) GROUP BY ALL
), flags AS (
    SELECT texts.*, NOT regexp_full_match(unit_code, '[0-9]{7}') AS code_format, unit_code IS NULL AS code_missing,
        NOT isnan(y) AND NOT isnan(x) AND NOT ({{_in_box}}) AS out_of_bounds
    FROM subject JOIN texts USING (stage, row_id)
)
SELECT rule_name, count(*) FILTER (earlier) AS n_before, count(*) FILTER (later) AS n_after,
    count(*) FILTER (earlier AND later IS NOT TRUE) AS n_fixed
FROM (
    SELECT rule_name, bool_or(met) FILTER (stage = 'before') AS earlier, bool_or(met) FILTER (stage = 'after') AS later
    FROM flags UNPIVOT INCLUDE NULLS (met FOR rule_name IN (COLUMNS(* EXCLUDE (stage, row_id))))
    GROUP BY rule_name, row_id
) GROUP BY rule_name
