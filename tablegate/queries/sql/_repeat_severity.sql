CASE
    WHEN 20 * repeated > n_rows THEN 'BLOCKER'
    WHEN 100 * repeated > n_rows THEN 'MAJOR'
    WHEN repeated > 0 THEN 'MINOR'
    ELSE 'INFO'
END
