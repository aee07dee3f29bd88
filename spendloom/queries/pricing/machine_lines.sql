-- Every virtual machine reading, in hours, cores and GiB.
SELECT source_id, interval_start, (interval_start AT TIME ZONE 'UTC')::DATE AS usage_date,
    date_trunc('month', usage_date)::DATE AS usage_month, nullif(namespace, '') AS namespace,
    nullif(vm_name, '') AS vm_name, nullif(node, '') AS node, nullif(vm_persistentvolumeclaim_name, '') AS claim,
    coalesce(vm_uptime_total_seconds, 0) / 3600 AS hours, coalesce(vm_cpu_request_cores, 0) AS cores,
    coalesce(vm_memory_request_bytes, 0) / 2 ^ 30 AS memory_gib
FROM vm_usage
