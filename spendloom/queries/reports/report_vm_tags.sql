WITH snapshots AS (
    SELECT source_id, list_min(list_reverse_sort(list(DISTINCT usage_date))[:2]) AS usage_date
    FROM labelled_pod_days GROUP BY source_id, usage_month
), labelled AS (
    SELECT source_id, usage_month, namespace, NULL AS claim, labels, unnest(label_list) AS label
    FROM labelled_pod_days SEMI JOIN snapshots USING (source_id, usage_date)
    UNION
    SELECT source_id, usage_month, namespace, claim, labels, unnest(label_list)
    FROM labelled_volume_days SEMI JOIN snapshots USING (source_id, usage_date) WHERE claim IS NOT NULL
), renamed AS (
    SELECT source_id, usage_month, namespace, claim, labels, coalesce(k.parent_key, label.key) AS key,
        first(label.value ORDER BY k.parent_key IS NOT NULL, label.key) AS value
    FROM labelled
    LEFT JOIN tag_keys k ON k.provider_type = 'Cluster' AND k.tag_key = label.key AND k.enabled AND k.parent_key <> ''
    GROUP BY ALL
), owned AS (
    SELECT *, max(value) FILTER (key = 'vm_kubevirt_io_name')
        OVER (PARTITION BY source_id, usage_month, namespace, claim, labels) AS owner
    FROM renamed
), keys AS (
    SELECT m.source_id, m.usage_month, m.namespace, m.vm_name, key AS tag_key,
        list_sort(list_distinct(coalesce(list(value) FILTER (claim IS NULL), list(value)))) AS tag_values
    FROM report_virtual_machines m JOIN owned USING (source_id, usage_month, namespace)
    WHERE if(claim IS NULL, owner = vm_name, list_contains(list_transform(claims, lambda c: c.claim), claim))
    GROUP BY ALL
)
SELECT source_id, usage_month, namespace, vm_name,
    coalesce(list(struct_pack(tag_key, tag_values) ORDER BY tag_key) FILTER (tag_key IS NOT NULL), []) AS tags
FROM report_virtual_machines LEFT JOIN keys USING (source_id, usage_month, namespace, vm_name)
GROUP BY ALL
