WITH subject AS (FROM upload_rows)
SELECT column_name, cell AS raw_value, min(received_at) AS first_received_at
FROM ({{_vocabulary_cells}}) WHERE cell IS NOT NULL AND NOT raw_listed GROUP BY ALL
