WITH rules(rule_name, severity, n_samples) AS (
    VALUES ('lat_lon_pair', 'BLOCKER', 50), ('lon_lat_pair', 'BLOCKER', 50), ('postal_pair', 'MAJOR', 50),
        ('service_counts', 'MINOR', 30), ('code_name', 'MAJOR', 50), ('town_state', 'INFO', 50),
        ('code_town', 'MINOR', 50)
), last_towns AS (
    SELECT unit_code, arg_max(town, row_id) AS last_town FROM facilities_prior
    WHERE regexp_full_match(unit_code, '[0-9]{7}') AND town IS NOT NULL GROUP BY ALL
), hits AS (
    SELECT rule_name, count(*) AS n, list(row_id ORDER BY row_id) AS ids FROM (
        SELECT row_id,
            {{given lat}} IS NOT NULL AND {{given lon}} IS NULL AS lat_lon_pair,
            {{given lon}} IS NOT NULL AND {{given lat}} IS NULL AS lon_lat_pair,
            abs(len({{items services}}) - len({{items service_abbrs}})) > 1 AS service_counts,
            state_code IS NOT NULL AND state_name IS NOT NULL
                AND list_contains(accepted_names, state_name) IS NOT TRUE AS code_name,
            town IS NOT NULL AND state_code IS NOT NULL AND seen IS NULL AS town_state,
            town != last_town AS code_town
        FROM facilities
        LEFT JOIN state_names USING (state_code)
        LEFT JOIN last_towns USING (unit_code)
        LEFT JOIN (SELECT DISTINCT town, state_code, true AS seen FROM facilities_prior) USING (town, state_code)
    ) UNPIVOT (met FOR rule_name IN (COLUMNS(* EXCLUDE row_id)))
    WHERE met GROUP BY ALL
)
SELECT rule_name,
    CASE WHEN rule_name = 'postal_pair' THEN 'skipped' WHEN n > 0 THEN 'fired' ELSE 'clean' END AS status,
    {{_channel}} AS channel, severity, coalesce(n, 0) AS n, coalesce(ids[:n_samples], []) AS sample_ids
FROM rules LEFT JOIN hits USING (rule_name)
