WITH contents AS ({{_contents}}), balances AS (
    SELECT upload_id, sum(n) AS balance FROM (
        SELECT upload_id, content, n FROM contents
        UNION ALL
        SELECT u.upload_id, content, -n FROM uploads u JOIN contents c ON c.upload_id = u.resend_of
    ) GROUP BY upload_id, content
)
SELECT upload_id, resend_of,
    sum(greatest(balance, 0))::BIGINT AS n_only_resent, sum(greatest(-balance, 0))::BIGINT AS n_only_original,
    n_only_resent = 0 AND n_only_original = 0 AS identical, if(identical, NULL, 'BLOCKER') AS severity
FROM uploads LEFT JOIN balances USING (upload_id) WHERE resend_of IS NOT NULL GROUP BY upload_id, resend_of
