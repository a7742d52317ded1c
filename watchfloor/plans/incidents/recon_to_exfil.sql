-- uses: rule_sightings
SELECT tick,
    array_to_string(list_sort(list(DISTINCT ip_source) FILTER (source_type = 'security' AND ip_source <> ''))[:5], ',')
        AS recon_ips,
    count(*) FILTER (source_type = 'security') AS recon_count, count(*) FILTER (source_type = 'db') AS db_dump_count
FROM rule_sightings WHERE rule = 'RECON_TO_EXFIL'
GROUP BY tick HAVING recon_ips <> '' AND db_dump_count > 0
