SELECT rule_name, channel, severity, n FROM ({{_release_content}}) WHERE check_name = 'geospatial'
