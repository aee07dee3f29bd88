WITH readings AS (
    SELECT *, interval_start = max(interval_start) OVER (PARTITION BY source_id, usage_month) AS ends_month,
        interval_start = max(interval_start) OVER (PARTITION BY source_id, usage_month, namespace, vm_name) AS is_latest
    FROM machine_lines
), mounted AS (
    SELECT source_id, usage_month, namespace, vm_name, claim, max(storageclass) AS storageclass,
        trunc(max(capacity_gib) * 2 ^ 30)::BIGINT AS capacity_bytes
    FROM (SELECT DISTINCT source_id, usage_month, namespace, vm_name, claim FROM machine_lines WHERE claim IS NOT NULL)
    LEFT JOIN volume_lines USING (source_id, usage_month, namespace, claim)
    GROUP BY ALL
), lists AS (
    SELECT source_id, usage_month, namespace, vm_name,
        list(struct_pack(claim, storageclass, capacity_bytes) ORDER BY claim) AS claim_list
    FROM mounted GROUP BY ALL
)
SELECT source_id, usage_month, namespace, vm_name, max(node) FILTER (is_latest) AS node,
    max(cores) FILTER (is_latest) AS request_cores, max(memory_gib) FILTER (is_latest) AS request_memory_gib,
    bool_or(ends_month) AS is_current, sum(hours) AS uptime_hours, coalesce(claim_list, []) AS claims
FROM readings LEFT JOIN lists USING (source_id, usage_month, namespace, vm_name)
GROUP BY ALL
