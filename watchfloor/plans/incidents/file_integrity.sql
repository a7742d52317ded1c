-- uses: rule_sightings
SELECT tick, string_agg(DISTINCT host, ',' ORDER BY host) FILTER (host <> '') AS hosts, count(*) AS event_count
FROM rule_sightings WHERE rule = 'WAZUH_FIM_CRITICAL'
GROUP BY tick HAVING hosts IS NOT NULL
