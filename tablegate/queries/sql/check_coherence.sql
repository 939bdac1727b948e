SELECT rule_name, channel, severity, n, ids[:if(rule_name = 'list_lengths', 30, 50)] AS sample_ids
FROM ({{_release_content}}) WHERE check_name = 'coherence'
