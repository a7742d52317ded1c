-- uses: rule_sightings, rule_firings
WITH missed AS (SELECT tick, rule, ip FROM rule_firings GROUP BY tick, rule, ip HAVING NOT bool_or(live))
SELECT tick, rule, ip, count(*) AS event_count, count(*) FILTER (received_at < tick) AS arrived_count,
    max(received_at) AS last_arrival
FROM rule_sightings SEMI JOIN missed USING (tick, rule, ip)
GROUP BY tick, rule, ip
