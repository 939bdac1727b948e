WITH a AS (SELECT row_number() OVER (ORDER BY row_id) AS k, {{_shared_cells}} AS cells FROM facilities_prior),
b AS (SELECT row_number() OVER (ORDER BY row_id) AS k, {{_shared_cells}} AS cells FROM facilities)
SELECT (SELECT count(*) FROM b) - (SELECT count(*) FROM a) AS rows_added,
    false AS columns_match, ['address'] AS columns_added, []::VARCHAR[] AS columns_removed,
    count(*) AS n_cells,
    count(*) FILTER ((old = new) IS NOT TRUE) AS cell_differences,
    count(*) FILTER (old IS NULL AND new IS NULL) AS n_both_missing,
    100 * (1 - cell_differences / nullif(n_cells, 0)) AS match_percent
FROM (SELECT unnest(a.cells) AS old, unnest(b.cells) AS new FROM a JOIN b USING (k))
