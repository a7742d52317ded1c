-- uses: rule_sightings
SELECT tick, ip, string_agg(DISTINCT host, ',' ORDER BY host) AS hosts, count(DISTINCT host) AS host_count
FROM rule_sightings WHERE rule = 'WAZUH_LATERAL_MOVE'
GROUP BY tick, ip HAVING host_count >= 2
