-- uses: local_events, feeds_to_incidents, attack_campaigns, timed_host_alerts
WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number, severity IN ('HIGH', 'CRITICAL') AS serious FROM local_events
), seen AS (
    SELECT number, date_trunc('minute', event_time) + to_minutes(age) AS tick, unnest([
        if((source_type, rule) IN (('security', 'SUSPICIOUS_PATH'), ('db', 'TABLE_DUMP')), 'RECON_TO_EXFIL', NULL),
        if(age <= 2 AND source_type IN ('security', 'db') AND severity = 'CRITICAL', 'MULTI_SOURCE_CRITICAL', NULL),
        if(age <= 3 AND source_type = 'security' AND serious, 'SUSTAINED_ATTACK', NULL),
        if(source_type = 'wazuh' AND rule = 'WAZUH_5720' AND host <> '', 'WAZUH_LATERAL_MOVE', NULL),
        if(source_type = 'wazuh' AND rule IN ('WAZUH_550', 'WAZUH_553') AND serious, 'WAZUH_FIM_CRITICAL', NULL)
    ]) AS rule, unnest(['', '', ip_source, ip_source, '']) AS ip
    FROM events, generate_series(1, 5) AS ages (age)
), addresses AS (
    SELECT number, ip_source AS address FROM events
    UNION SELECT number, host_ip FROM events JOIN (SELECT DISTINCT host, host_ip FROM timed_host_alerts) USING (host)
    WHERE host <> ''
), tied AS (
    SELECT tick, rule, seen.ip, campaign, campaign_size, count(DISTINCT address) AS shared_addresses,
        count(DISTINCT number) AS events
    FROM seen JOIN addresses USING (number) JOIN attack_campaigns ON address = attack_campaigns.ip GROUP BY ALL
)
SELECT tick, rule, ip, coalesce(tied.campaign, '') AS campaign, severity, coalesce(campaign_size, 0) AS campaign_size,
    coalesce(shared_addresses, 0) AS shared_addresses, coalesce(tied.events, 0) AS events,
    tied.campaign IS NOT NULL
        AND row_number() OVER (PARTITION BY tick, rule, ip ORDER BY tied.events DESC, tied.campaign) = 1 AS is_main
FROM feeds_to_incidents LEFT JOIN tied USING (tick, rule, ip)
