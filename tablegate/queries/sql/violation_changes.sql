WITH subject AS (SELECT *, lat AS y, lon AS x FROM facilities_prior), broken AS (
    SELECT row_id, a.reasons AS earlier, b.reasons AS later,
        unnest(list_distinct(list_concat(a.reasons, b.reasons))) AS rule_name
    FROM ({{_admission}}) a FULL JOIN ({{_admitted_release}}) b USING (row_id)
)
SELECT row_id, rule_name, CASE
    WHEN earlier IS NULL THEN 'arrived'
    WHEN later IS NULL THEN 'left'
    WHEN list_contains(earlier, rule_name) AND list_contains(later, rule_name) THEN 'open'
    WHEN list_contains(earlier, rule_name) THEN 'fixed'
    ELSE 'regressed'
END AS trend
FROM broken
