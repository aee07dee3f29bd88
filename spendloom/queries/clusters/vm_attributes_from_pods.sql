WITH snapshots AS (
    SELECT source_id, usage_month, list_min(list_reverse_sort(list(DISTINCT usage_date))[:2]) AS snapshot_date
    FROM pod_lines WHERE node IS NOT NULL GROUP BY ALL
), machine_pods AS (
    SELECT p.*, e.value AS vm_name
    FROM pod_lines p JOIN json_entries e ON e.json = p.pod_labels AND e.key = 'vm_kubevirt_io_name'
    WHERE e.value <> '' AND p.node IS NOT NULL
), mounted AS (
    SELECT source_id, usage_month, namespace, vm_name, list_sort(list_distinct(list(claim))) AS claim_list
    FROM (SELECT DISTINCT source_id, usage_month, namespace, vm_name, pod FROM machine_pods)
    JOIN volume_lines USING (source_id, usage_month, namespace, pod)
    GROUP BY ALL
)
SELECT source_id, usage_month, namespace, vm_name, snapshot_date, max(node) AS node,
    sum(cpu_request_hours) / 24 AS request_cores, sum(memory_request_hours) / 24 AS request_memory_gib,
    coalesce(claim_list, []) AS claims
FROM machine_pods
JOIN snapshots USING (source_id, usage_month)
LEFT JOIN mounted USING (source_id, usage_month, namespace, vm_name)
WHERE usage_date = snapshot_date
GROUP BY ALL
