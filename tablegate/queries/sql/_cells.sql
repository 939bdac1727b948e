-- The text cells of the rows in `subject`.
SELECT * FROM subject UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    region_name, state_name, state_code, town, unit_name, address, phone, unit_code, services,
    service_abbrs, serum_type, layer, source_path))
