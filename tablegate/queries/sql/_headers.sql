-- Each upload with the names and the types of its header.
WITH headers AS (FROM uploads)
SELECT uploads.*, coalesce(names, []) AS names, coalesce(types, []) AS types
FROM uploads LEFT JOIN (
    SELECT upload_id, list(field_name ORDER BY place) AS names, list(field_type ORDER BY place) AS types
    FROM ({{_header_fields}}) GROUP BY upload_id
) USING (upload_id)
