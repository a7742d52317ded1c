SELECT metric,
    coalesce(
        array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(m.labels)) IF e.value NOT NULL], ','),
        ''
    ) AS labels,
    m.labels['topic'] AS topic, m.labels['consumergroup'] AS consumergroup,
    m.ts AT TIME ZONE 'UTC' AS ts, max(value) AS value
FROM metric_samples m WHERE isfinite(m.value)
GROUP BY ALL
