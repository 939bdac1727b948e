CASE WHEN severity IN ('BLOCKER', 'MAJOR') THEN 'error' WHEN severity = 'MINOR' THEN 'warning' ELSE 'info' END
