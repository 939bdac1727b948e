WITH original AS (
    FROM ({{_admitted_release}}) WHERE NOT bad_code QUALIFY row_id = min(row_id) OVER (PARTITION BY code_key)
), latest AS (
    FROM ({{_admitted_lines}}) WHERE NOT bad_code
    QUALIFY row_number() OVER (
        PARTITION BY code_key ORDER BY edited_at DESC NULLS LAST, received_at DESC, upload_id DESC, line_no DESC) = 1
)
SELECT code_key, if(code_key IN (SELECT code_key FROM original), 'updated', 'inserted') AS outcome,
    upload_id, line_no, unit_name, state_code, phone, {{given y}} AS lat, {{given x}} AS lon
FROM latest
UNION ALL
SELECT code_key, 'kept', NULL, NULL, unit_name, state_code, phone, {{given y}}, {{given x}}
FROM original ANTI JOIN latest USING (code_key)
