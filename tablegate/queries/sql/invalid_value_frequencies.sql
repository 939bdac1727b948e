WITH subject AS (FROM facilities)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(row_id))::INTEGER AS place,
    bare AS invalid_value, count(*) AS n, min(row_id) AS first_row_id
FROM ({{_vocabulary_cells}}) WHERE invalid GROUP BY column_name, bare QUALIFY place <= 20
