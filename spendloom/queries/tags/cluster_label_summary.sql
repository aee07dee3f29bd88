WITH entries AS (
    SELECT source_id, usage_month, 'pod' AS kind, namespace, node, unnest(label_list) AS label FROM labelled_pod_days
    UNION SELECT source_id, usage_month, 'volume', namespace, node, unnest(label_list) FROM labelled_volume_days
)
SELECT source_id, usage_month, kind, namespace, node, label.key AS tag_key, list_sort(list(label.value)) AS tag_values
FROM entries
WHERE label.key IN (SELECT k.tag_key FROM tag_keys k WHERE enabled AND provider_type = 'Cluster')
GROUP BY ALL
