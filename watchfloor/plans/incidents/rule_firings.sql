-- uses: rule_sightings
-- Each rule is tested twice: on all events, and ("live") on those received before the tick.
SELECT live, tick, rule, ip, severity, count(*) AS event_count
FROM rule_sightings, (VALUES (false), (true)) AS views (live)
WHERE NOT live OR received_at < tick
GROUP BY ALL
HAVING CASE rule
    WHEN 'RECON_TO_EXFIL' THEN bool_or(source_type = 'security' AND ip_source <> '') AND bool_or(source_type = 'db')
    WHEN 'MULTI_SOURCE_CRITICAL' THEN count(DISTINCT source_type) = 2
    WHEN 'SUSTAINED_ATTACK' THEN count(DISTINCT event_rule) >= 3
    WHEN 'WAZUH_LATERAL_MOVE' THEN count(DISTINCT host) >= 2
    WHEN 'WAZUH_FIM_CRITICAL' THEN bool_or(host <> '')
END
