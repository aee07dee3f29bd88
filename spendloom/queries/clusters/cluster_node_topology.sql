WITH labelled AS (
    SELECT source_id, entity AS node, bool_or(key = 'node_role_kubernetes_io' AND value = 'infra') AS is_infra,
        max(nullif(lower(value), '')) FILTER (key = 'kubernetes_io_arch') AS architecture
    FROM cluster_labels JOIN json_entries ON json = labels
    WHERE kind = 'node'
    GROUP BY ALL
)
SELECT source_id, node, max(resource_id) AS resource_id, max(cpu_cores) AS cpu_cores,
    coalesce(max(node_role), CASE WHEN bool_or(namespace = 'platform-apiserver') THEN 'master'
        WHEN bool_or(is_infra) THEN 'infra' ELSE 'worker' END) AS node_role,
    max(architecture) AS architecture, min(moment) AS first_seen, max(moment) AS last_seen
FROM pod_lines LEFT JOIN labelled USING (source_id, node)
WHERE node IS NOT NULL
GROUP BY ALL
