WITH pairs AS (
    SELECT service, abbr, count(*) AS n
    FROM (
        SELECT nfc_normalize(unnest(a)) AS service, nfc_normalize(unnest(b)) AS abbr
        FROM (SELECT {{items services}} AS a, {{items service_abbrs}} AS b FROM facilities)
        WHERE len(a) = len(b)
    ) GROUP BY ALL
)
SELECT *, first_value(abbr) OVER (PARTITION BY service ORDER BY n DESC, abbr) AS usual_abbr,
    n / sum(n) OVER (PARTITION BY service) AS pair_share
FROM pairs
