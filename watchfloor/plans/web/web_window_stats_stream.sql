-- uses: complete_requests
WITH windows AS (
    SELECT arrival_window AS window_start, count(*) AS requests_total, count(DISTINCT ip) AS unique_ips,
        coalesce(sum(bytes), 0)::BIGINT AS bytes_total,
        list_sort(map_entries(histogram(floor(status / 100)::BIGINT || 'xx'))) AS classes,
        list_sort(map_entries(histogram(method))) AS verbs,
        list_sort([{rank: -e.value::BIGINT, path: e.key} FOR e IN map_entries(histogram(path))])[:5] AS paths,
        list_sort(map_entries(histogram(ip))) AS ips
    FROM complete_requests GROUP BY arrival_window
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, requests_total, unique_ips, bytes_total,
    array_to_string([e.key || '=' || e.value FOR e IN classes], ',') AS status_classes,
    array_to_string([e.key || '=' || e.value FOR e IN verbs], ',') AS methods,
    array_to_string([e.path || '=' || -e.rank FOR e IN paths], ',') AS top_paths,
    coalesce(array_to_string([e.key FOR e IN ips IF e.value > 50], ','), '') AS suspicious_ips
FROM windows
