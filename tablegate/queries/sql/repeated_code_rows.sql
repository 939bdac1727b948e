SELECT row_id, {{squeeze unit_code}} AS code_key,
    count(*) OVER (PARTITION BY code_key) AS n_holders,
    min(row_id) OVER (PARTITION BY code_key) AS first_row_id,
    row_number() OVER (PARTITION BY code_key ORDER BY row_id) AS occurrence
FROM facilities WHERE unit_code IS NOT NULL QUALIFY n_holders > 1
