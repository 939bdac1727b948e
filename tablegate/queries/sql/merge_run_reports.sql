SELECT if(grouping(r.dataset) = 0, 'dataset', 'all') AS scope, coalesce(r.dataset, '') AS dataset,
    count(results) AS n_reports, count(*) - count(results) AS n_unreadable,
    coalesce(sum(list_sum([len(c.errors) FOR c IN results])), 0)::BIGINT AS total_errors,
    coalesce(sum(list_sum([len(c.warnings) FOR c IN results])), 0)::BIGINT AS total_warnings,
    CASE WHEN n_reports > 0 THEN total_errors = 0 END AS all_passed
FROM ({{_reports}}) r GROUP BY ROLLUP (r.dataset)
