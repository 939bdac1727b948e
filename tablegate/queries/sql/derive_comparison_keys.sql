SELECT row_id, {{trim translate(unit_code, chr(9) || chr(10) || ' ', '')}} AS clean_code,
    {{squeeze unit_code}} AS code_key,
    regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS phone_digits,
    {{fold unit_name}} AS name_key, {{fold town}} AS town_key
FROM facilities
