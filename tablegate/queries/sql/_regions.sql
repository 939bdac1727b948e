SELECT state_code, arg_max(region_name, list_no) AS region
FROM (SELECT unnest(state_codes) AS state_code, region_name, list_no FROM region_states)
GROUP BY state_code
