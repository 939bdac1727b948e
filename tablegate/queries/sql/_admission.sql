-- The rows of `subject` (with coordinates y and x) and the admission rules that they break.
SELECT *, {{code unit_code}} AS code_key, code_key IS NULL AS bad_code,
    known_state IS NULL AS bad_state, ({{_in_box}}) IS NOT TRUE AS bad_location,
    list_where(['code', 'state', 'location'], [bad_code, bad_state, bad_location]) AS reasons
FROM subject LEFT JOIN (SELECT state_code AS known_state FROM state_names) ON known_state = {{trim state_code}}
