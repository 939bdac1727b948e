WITH cells AS (
    SELECT row_id, [regexp_replace(p, '[^0-9]', '', 'g') FOR p IN regexp_split_to_array(phone, '/| e ')
        IF regexp_matches(p, '[0-9]')] AS pieces
    FROM facilities
), pieces AS (
    SELECT *, length(digits) IN (10, 11) AND digits[1] != '0' AS is_full,
        CASE WHEN is_full THEN digits[3:] WHEN length(digits) IN (8, 9) THEN digits END AS number
    FROM (SELECT row_id, generate_subscripts(pieces, 1)::INTEGER AS piece_no, unnest(pieces) AS digits FROM cells)
)
SELECT row_id, piece_no, digits,
    '(' || last_value(if(is_full, digits[:2], NULL) IGNORE NULLS) OVER (PARTITION BY row_id ORDER BY piece_no)
    || ') ' || left(number, -4) || '-' || right(number, 4) AS formatted
FROM pieces
