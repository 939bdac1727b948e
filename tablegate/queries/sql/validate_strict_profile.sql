WITH parsed AS (
    SELECT nullif({{trim COLUMNS(* EXCLUDE (upload_id, line_no, edited_at, received_at, lat, lon, y, x))}}, ''),
        {{given y}} AS lat, {{given x}} AS lon
    FROM ({{_lines}})
), counts AS (
    SELECT count(*) FILTER (NOT regexp_full_match(unit_code, '[0-9]{7}')) AS code_format,
        count(lat) FILTER (lon IS NULL) AS lat_without_lon,
        count(lon) FILTER (lat IS NULL) AS lon_without_lat,
        count(*) FILTER (length(regexp_replace(phone, '\P{Nd}', '', 'g')) NOT BETWEEN 8 AND 15) AS phone_digits,
        count(*) FILTER (abs(lat) > 90 OR abs(lon) > 180) AS outside_world,
        count(*) FILTER (lat < -34 OR lat > 6 OR lon < -74 OR lon > -34) AS outside_box,
        count(*) - count(COLUMNS(* EXCLUDE (address, phone, service_abbrs, serum_type, source_path))) AS "required_\0"
    FROM parsed
)
SELECT rule_name,
    if(rule_name IN ('code_format', 'lat_without_lon', 'lon_without_lat'), 'BLOCKER', 'MAJOR') AS severity,
    n, max(n) OVER () = 0 AS gate_passed
FROM counts UNPIVOT (n FOR rule_name IN (COLUMNS(*)))
