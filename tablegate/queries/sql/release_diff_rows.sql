SELECT row_id, 'changed' AS change_kind, list(column_name ORDER BY place) AS changed_columns
FROM ({{_cell_changes}}) WHERE old IS DISTINCT FROM new GROUP BY row_id
UNION ALL SELECT row_id, 'added', [] FROM facilities ANTI JOIN facilities_prior USING (row_id)
UNION ALL SELECT row_id, 'removed', [] FROM facilities_prior ANTI JOIN facilities USING (row_id)
