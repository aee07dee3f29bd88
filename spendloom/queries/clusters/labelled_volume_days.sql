-- The storage summary with its labels also as a list.
WITH placed AS MATERIALIZED (
    SELECT row_number() OVER () AS placed_id, v.*, p.node,
        greatest(count(DISTINCT p.node) OVER (PARTITION BY v.source_id, v.usage_date, v.volume), 1) AS mounts
    FROM volume_lines v
    LEFT JOIN (SELECT DISTINCT source_id, usage_date, namespace, pod, node FROM pod_lines WHERE node IS NOT NULL) p
        USING (source_id, usage_date, namespace, pod)
), layers AS (
    SELECT placed_id, unnest([n.json, s.json, persistentvolume_labels, persistentvolumeclaim_labels]) AS json,
        unnest([1, 2, 3, 4]) AS layer
    FROM placed p
    LEFT JOIN day_labels n
        ON (n.source_id, n.usage_date, n.kind, n.entity) = (p.source_id, p.usage_date, 'node', p.node)
    LEFT JOIN day_labels s
        ON (s.source_id, s.usage_date, s.kind, s.entity) = (p.source_id, p.usage_date, 'namespace', p.namespace)
), entries AS (
    SELECT placed_id, key, arg_max(value, layer) AS value FROM layers JOIN cluster_label_entries USING (json)
    GROUP BY ALL
), merged AS (
    SELECT placed_id, list({'key': key, 'value': value} ORDER BY key) AS entry_list,
        string_agg(key || '=' || value, '|' ORDER BY key) AS entry_text
    FROM entries
    GROUP BY ALL
)
SELECT source_id, usage_date, usage_month, namespace, node, claim, volume, storageclass,
    coalesce(entry_text, '') AS labels, coalesce(entry_list, []) AS label_list,
    max(capacity_gib) AS capacity_gib, sum(capacity_gib_months) AS capacity_gib_months,
    sum(request_gib_months / mounts) AS request_gib_months, sum(usage_gib_months / mounts) AS usage_gib_months
FROM placed LEFT JOIN merged USING (placed_id)
GROUP BY ALL
