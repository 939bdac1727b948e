SELECT row_number() OVER (ORDER BY region_name NULLS LAST, row_id)::INTEGER AS place,
    row_id, region_name, unit_code, unit_name
FROM facilities QUALIFY place <= 100
