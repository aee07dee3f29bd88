-- The pod summary with its labels also as a list.
WITH layers AS (
    SELECT DISTINCT p.source_id, p.usage_date, coalesce(p.namespace, '') AS project, p.node, p.pod_labels,
        unnest([n.json, s.json, p.pod_labels]) AS json, unnest([1, 2, 3]) AS layer
    FROM pod_lines p
    LEFT JOIN day_labels n
        ON (n.source_id, n.usage_date, n.kind, n.entity) = (p.source_id, p.usage_date, 'node', p.node)
    LEFT JOIN day_labels s
        ON (s.source_id, s.usage_date, s.kind, s.entity) = (p.source_id, p.usage_date, 'namespace', p.namespace)
), entries AS (
    SELECT source_id, usage_date, project, node, pod_labels, key, arg_max(value, layer) AS value
    FROM layers JOIN cluster_label_entries USING (json)
    GROUP BY ALL
), merged AS (
    SELECT source_id, usage_date, project, node, pod_labels,
        list({'key': key, 'value': value} ORDER BY key) AS entry_list,
        string_agg(key || '=' || value, '|' ORDER BY key) AS entry_text
    FROM entries
    GROUP BY ALL
)
SELECT source_id, usage_date, usage_month, namespace, node, coalesce(entry_text, '') AS labels,
    coalesce(entry_list, []) AS label_list, sum(COLUMNS('_hours$')), max(resource_id) AS resource_id
FROM (SELECT *, coalesce(namespace, '') AS project FROM pod_lines)
LEFT JOIN merged USING (source_id, usage_date, project, node, pod_labels)
WHERE node IS NOT NULL
GROUP BY ALL
