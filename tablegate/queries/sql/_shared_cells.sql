-- The cells of the 14 columns that both releases have, as a list of comparable text.
[
    region_name, state_name, state_code, town, unit_name, phone, unit_code, services, service_abbrs,
    if(lat = 0, '0', {{given lat}}::VARCHAR), if(lon = 0, '0', {{given lon}}::VARCHAR),
    serum_type, layer, source_path
]
