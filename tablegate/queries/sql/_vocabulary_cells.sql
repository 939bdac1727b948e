-- The cells of `subject` that have a vocabulary, and whether it lists them raw and trimmed.
SELECT *, {{trim cell}} AS bare,
    coalesce(if(case_sensitive, list_contains(allowed, cell),
        list_contains([lower(e) FOR e IN allowed], lower(cell))), false) AS raw_listed,
    if(cell IS NULL, NOT allow_null, NOT coalesce(if(case_sensitive, list_contains(allowed, bare),
        list_contains([lower(e) FOR e IN allowed], lower(bare))), false)) AS invalid
FROM ({{_cells}}) JOIN vocabularies USING (column_name)
