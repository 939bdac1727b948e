WITH subject AS ({{_lines}}) {{_admission}}
