-- Every pod reading in core-hours and GiB-hours.
SELECT source_id, interval_start AT TIME ZONE 'UTC' AS moment, moment::DATE AS usage_date,
    date_trunc('month', usage_date)::DATE AS usage_month,
    nullif(namespace, '') AS namespace, nullif(pod, '') AS pod, nullif(node, '') AS node,
    nullif(resource_id, '') AS resource_id, nullif(node_role, '') AS node_role,
    coalesce(pod_labels, '') AS pod_labels,
    coalesce(pod_usage_cpu_core_seconds, 0) / 3600 AS cpu_usage_hours,
    coalesce(pod_request_cpu_core_seconds, 0) / 3600 AS cpu_request_hours,
    coalesce(pod_limit_cpu_core_seconds, 0) / 3600 AS cpu_limit_hours,
    greatest(cpu_usage_hours, cpu_request_hours) AS cpu_effective_hours,
    coalesce(pod_usage_memory_byte_seconds, 0) / 3600 / 2 ^ 30 AS memory_usage_hours,
    coalesce(pod_request_memory_byte_seconds, 0) / 3600 / 2 ^ 30 AS memory_request_hours,
    coalesce(pod_limit_memory_byte_seconds, 0) / 3600 / 2 ^ 30 AS memory_limit_hours,
    greatest(memory_usage_hours, memory_request_hours) AS memory_effective_hours,
    coalesce(node_capacity_cpu_cores, 0) AS cpu_cores,
    coalesce(node_capacity_memory_bytes, 0) / 2 ^ 30 AS memory_gib,
    coalesce(node_capacity_cpu_core_seconds, 0) / 3600 AS cpu_capacity,
    coalesce(node_capacity_memory_byte_seconds, 0) / 3600 / 2 ^ 30 AS memory_capacity
FROM pod_usage
