WITH subject AS ({{_release_subject}}) FROM ({{_content_findings}})
