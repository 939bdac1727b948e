SELECT report_id, dataset, run_at, generate_subscripts(results, 1)::INTEGER AS result_no,
    unnest(results, max_depth := 2)
FROM ({{_reports}})
