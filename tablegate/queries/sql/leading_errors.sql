SELECT report_id, result_no, category AS check_name,
    [coalesce(json_extract_string(e, 'message'), '') FOR e IN errors[:3]] AS messages,
    greatest(len(errors) - 3, 0)::INTEGER AS n_more
FROM ({{_results}}) WHERE len(errors) > 0
