-- uses: rule_sightings
SELECT tick,
    string_agg(DISTINCT event_rule, ',' ORDER BY event_rule) FILTER (source_type = 'security') AS security_rules,
    string_agg(DISTINCT event_rule, ',' ORDER BY event_rule) FILTER (source_type = 'db') AS db_rules,
    count(*) FILTER (source_type = 'security') AS security_count, count(*) FILTER (source_type = 'db') AS db_count
FROM rule_sightings WHERE rule = 'MULTI_SOURCE_CRITICAL'
GROUP BY tick HAVING security_count > 0 AND db_count > 0
