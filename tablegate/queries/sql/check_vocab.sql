WITH subject AS (FROM facilities)
SELECT 'vocab_' || column_name AS rule_name, {{_channel}} AS channel, severity, count(*) AS n,
    count(DISTINCT [bare]) AS n_distinct, list(row_id ORDER BY row_id)[:50] AS sample_ids
FROM ({{_vocabulary_cells}}) WHERE invalid GROUP BY column_name, severity
