SELECT file_id, source_id, CASE WHEN NOT list_contains(header, 'interval_start') THEN 'unknown'
    WHEN list_has_all(header, ['namespace', 'pod', 'persistentvolumeclaim', 'persistentvolume',
        'persistentvolumeclaim_usage_byte_seconds', 'persistentvolume_labels']) THEN 'storage'
    WHEN list_has_all(header, ['namespace', 'pod', 'node', 'pod_usage_cpu_core_seconds',
        'pod_usage_memory_byte_seconds', 'pod_labels']) THEN 'pod'
    WHEN list_has_all(header, ['node', 'node_labels']) THEN 'node_labels'
    WHEN list_has_all(header, ['namespace', 'namespace_labels']) THEN 'namespace_labels'
    WHEN list_has_all(header, ['namespace', 'node', 'vm_name', 'vm_uptime_total_seconds', 'vm_labels']) THEN 'vm'
    WHEN list_has_all(header, ['namespace', 'node', 'pod', 'gpu_uuid', 'gpu_pod_uptime']) THEN 'gpu'
    ELSE 'unknown' END AS report_type, len(header)::INTEGER AS column_count
FROM file_headers
WHERE provider_type = 'Cluster'
