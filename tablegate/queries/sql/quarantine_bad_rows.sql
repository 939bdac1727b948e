WITH judged AS (
    SELECT row_id,
        reasons || if(NOT bad_code AND row_id > min(row_id) OVER (PARTITION BY code_key), ['unique'], []) AS reasons
    FROM ({{_admitted_release}})
)
SELECT row_id, len(reasons) = 0 AS accepted, reasons FROM judged
