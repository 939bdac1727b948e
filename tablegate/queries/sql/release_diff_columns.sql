SELECT column_name, count(*) AS n_compared,
    count(new) FILTER (old IS NULL) AS n_filled,
    count(old) FILTER (new IS NULL) AS n_emptied,
    count(*) FILTER (old IS NULL AND new IS NULL) AS n_both_missing,
    count(*) FILTER (old != new) AS n_altered,
    100 * count(*) FILTER (old IS NOT DISTINCT FROM new) / count(*) AS match_percent
FROM ({{_cell_changes}}) GROUP BY column_name
