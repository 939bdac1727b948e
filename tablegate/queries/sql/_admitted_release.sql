WITH subject AS ({{_release_subject}}) {{_admission}}
