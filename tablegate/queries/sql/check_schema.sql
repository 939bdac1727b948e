WITH headers AS (FROM uploads) FROM ({{_header_findings}})
