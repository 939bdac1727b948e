-- The fields of each row of `headers`, without nameless ones and later repeats of a name.
SELECT upload_id, place, field.field_name, field.field_type
FROM (SELECT upload_id, unnest(header_fields) AS field, generate_subscripts(header_fields, 1) AS place FROM headers)
WHERE field.field_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upload_id, field.field_name ORDER BY place) = 1
