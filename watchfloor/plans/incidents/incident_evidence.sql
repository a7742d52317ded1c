-- uses: rule_sightings, siem_correlate_stream
WITH evidence AS (
    SELECT *, row_number() OVER (
        PARTITION BY tick, rule, ip, source_type
        ORDER BY event_time, event_severity, event_rule, description, ip_source, user_name, host
    ) AS turn
    FROM rule_sightings SEMI JOIN siem_correlate_stream USING (tick, rule, ip)
    QUALIFY turn <= CASE rule
        WHEN 'RECON_TO_EXFIL' THEN 3 WHEN 'MULTI_SOURCE_CRITICAL' THEN 2 WHEN 'WAZUH_FIM_CRITICAL' THEN 4 ELSE 5
    END
)
SELECT tick, rule, ip, (row_number() OVER (PARTITION BY tick, rule, ip ORDER BY source_type DESC, turn))::INT AS place,
    event_time, source_type, event_severity, event_rule,
    coalesce(nullif(ip_source, ''), nullif(user_name, ''), '?') AS actor,
    greatest(count(*) OVER (PARTITION BY tick, rule, ip) - 4, 0)::INT AS left_out
FROM evidence QUALIFY place <= 4
