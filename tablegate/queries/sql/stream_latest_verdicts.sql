FROM ({{_outcomes}})
QUALIFY row_number() OVER (PARTITION BY dataset, check_name ORDER BY run_at DESC, report_id DESC) = 1
