WITH subject AS (FROM facilities)
SELECT column_name, count(cell) AS n_values,
    count(*) FILTER (cell != {{trim cell}}) AS n_padded,
    count(*) FILTER ({{trim cell}} = '') AS n_blank,
    count(*) FILTER (contains(cell, chr(160))) AS n_nbsp,
    count(*) FILTER (contains(cell, chr(8203))) AS n_zero_width,
    count(*) FILTER (contains(cell, chr(8211))) AS n_en_dash,
    count(*) FILTER (contains(cell, chr(8212))) AS n_em_dash,
    count(*) FILTER (regexp_matches(cell, '[\n\r]')) AS n_line_break,
    count(*) FILTER (cell != nfc_normalize(cell)) AS n_not_nfc
FROM ({{_cells}}) GROUP BY column_name
