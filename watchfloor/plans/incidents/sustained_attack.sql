-- uses: rule_sightings
SELECT tick, ip, string_agg(DISTINCT event_rule, ',' ORDER BY event_rule) AS rules, count(*) AS event_count
FROM rule_sightings WHERE rule = 'SUSTAINED_ATTACK'
GROUP BY tick, ip HAVING count(DISTINCT event_rule) >= 3
