WITH subject AS ({{_release_subject}}), broken AS MATERIALIZED (
    FROM ({{_hits}}) JOIN facilities USING (row_id)
), counts AS (
    SELECT rule_name, count(*) AS n FROM broken GROUP BY ALL
), axes(column_name, low, high) AS (
    VALUES ('lat', '-33.75', '5.27'), ('lon', '-73.99', '-32.39')
), evidence AS (
    SELECT rule_name, if(rule_name = 'code_format', 'unit_code', 'phone') AS column_name,
        [if(rule_name = 'code_format', '^\d{7}$', '^\(?\d{2}\)?\s?\d{4,5}-?\d{4}$')] AS expected,
        list(if(rule_name = 'code_format', unit_code, phone) ORDER BY row_id)[:5] AS found
    FROM broken WHERE rule_name IN ('code_format', 'phone_format') GROUP BY rule_name
    UNION ALL BY NAME
    SELECT 'vocab_' || column_name AS rule_name, column_name,
        any_value([entry FOR entry IN allowed IF entry IS NOT NULL])[:10] AS expected,
        list(invalid_value ORDER BY place) AS found, list(n ORDER BY place) AS found_counts
    FROM ({{invalid_value_frequencies}}) JOIN vocabularies USING (column_name) GROUP BY column_name
    UNION ALL BY NAME
    SELECT rule_name, if(rule_name = 'region_mismatch', 'region_name', 'state_name') AS column_name,
        list(state_code || ':' || found_value ORDER BY place) AS found,
        list(n ORDER BY place) AS found_counts
    FROM ({{mismatch_pairs_top}}) GROUP BY rule_name
    UNION ALL BY NAME
    SELECT 'key_repeated' AS rule_name, column_name, top_keys AS found, top_counts AS found_counts
    FROM ({{candidate_keys}}) WHERE column_name = 'unit_code' AND n_repeated_rows > 0
    UNION ALL BY NAME
    SELECT rule_name, column_name, count(*) AS own_n, [low, high] AS expected,
        list(degrees ORDER BY row_id)[:5] AS found_numbers
    FROM broken UNPIVOT (degrees FOR column_name IN (lat, lon)) JOIN axes USING (column_name)
    WHERE rule_name = 'out_of_bounds' AND degrees NOT BETWEEN low::DOUBLE AND high::DOUBLE
    GROUP BY rule_name, column_name, low, high
    UNION ALL BY NAME
    SELECT 'hash_differs' AS rule_name, column_name, 1 AS own_n FROM (
        SELECT 'address' AS column_name
        UNION
        SELECT column_name FROM ({{_cell_changes}})
        WHERE old IS DISTINCT FROM new OR EXISTS (
            FROM facilities a FULL JOIN facilities_prior b ON a.row_id = b.row_id
            WHERE a.row_id IS NULL OR b.row_id IS NULL
        )
    )
)
SELECT rule_name, column_name, coalesce(own_n, n) AS n, coalesce(expected, []) AS expected,
    coalesce(found, []) AS found, coalesce(found_counts, []) AS found_counts,
    coalesce(found_numbers, []) AS found_numbers
FROM evidence LEFT JOIN counts USING (rule_name)
