SELECT row_id, unnest(a.cells) AS old, unnest(b.cells) AS new, unnest(range(14)) AS place, unnest([
    'region_name', 'state_name', 'state_code', 'town', 'unit_name', 'phone', 'unit_code', 'services',
    'service_abbrs', 'lat', 'lon', 'serum_type', 'layer', 'source_path'
]) AS column_name
FROM (SELECT row_id, {{_shared_cells}} AS cells FROM facilities_prior) a
JOIN (SELECT row_id, {{_shared_cells}} AS cells FROM facilities) b USING (row_id)
