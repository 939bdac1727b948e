WITH coded AS (
    SELECT {{code unit_code}} AS code_key,
        * EXCLUDE (row_id, unit_code) REPLACE ({{given lat}} AS lat, {{given lon}} AS lon)
    FROM facilities
)
SELECT code_key, count(*) AS n_rows, count(DISTINCT coded) AS n_versions, list_where(
    ['region_name', 'state_name', 'state_code', 'town', 'unit_name', 'address', 'phone', 'services',
        'service_abbrs', 'lat', 'lon', 'serum_type', 'layer', 'source_path'],
    [n > 1 FOR n IN [
        count(DISTINCT [region_name]), count(DISTINCT [state_name]), count(DISTINCT [state_code]),
        count(DISTINCT [town]), count(DISTINCT [unit_name]), count(DISTINCT [address]),
        count(DISTINCT [phone]), count(DISTINCT [services]), count(DISTINCT [service_abbrs]),
        count(DISTINCT [lat]), count(DISTINCT [lon]), count(DISTINCT [serum_type]),
        count(DISTINCT [layer]), count(DISTINCT [source_path])
    ]]) AS differing_columns
FROM coded WHERE code_key IS NOT NULL GROUP BY code_key HAVING n_rows > 1
