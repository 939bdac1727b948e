WITH by_name AS (
    SELECT {{fold name}} AS form, min(state_code) AS code
    FROM (SELECT state_code, unnest(accepted_names) AS name FROM state_names)
    GROUP BY form HAVING count(DISTINCT state_code) = 1
), mended AS (
    SELECT row_id,
        CASE WHEN c.state_code IS NOT NULL THEN 'code' WHEN n.code IS NOT NULL THEN 'name' ELSE 'none' END AS found_by,
        coalesce(s.state_code, f.state_code) AS state_code,
        coalesce([name FOR name IN s.accepted_names IF name IS NOT NULL][1], f.state_name) AS state_name,
        coalesce(r.region, f.region_name) AS region_name
    FROM facilities f
    LEFT JOIN state_names c ON c.state_code = upper({{trim f.state_code}})
    LEFT JOIN by_name n ON n.form = {{fold f.state_name}}
    LEFT JOIN state_names s ON s.state_code = coalesce(c.state_code, n.code)
    LEFT JOIN ({{_regions}}) r ON r.state_code = s.state_code
)
SELECT m.*, m.state_code IS DISTINCT FROM f.state_code OR m.state_name IS DISTINCT FROM f.state_name
    OR m.region_name IS DISTINCT FROM f.region_name AS changed
FROM mended m JOIN facilities f USING (row_id)
