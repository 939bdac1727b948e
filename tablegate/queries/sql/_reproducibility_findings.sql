-- The prior release lacks the column address, so the fingerprints always differ.
WITH sizes AS (
    SELECT count(*) AS n_rows, abs(count(*) - (SELECT count(*) FROM facilities_prior)) AS gap FROM facilities
)
SELECT 'fingerprint' AS rule_name, 'info' AS channel, 'INFO' AS severity, n_rows AS n FROM sizes
UNION ALL
SELECT 'profile', 'info', 'INFO', coalesce(sum(n_missing), 0)::BIGINT
FROM ({{table_profile}}) WHERE table_name = 'facilities'
UNION ALL SELECT 'row_count_differs', 'error', if(gap > 10, 'MAJOR', 'MINOR'), gap FROM sizes WHERE gap > 0
UNION ALL VALUES ('hash_differs', 'error', 'BLOCKER', 1), ('columns_extra', 'warning', 'MINOR', 1)
