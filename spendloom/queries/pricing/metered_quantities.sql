-- Every pod, storage and idle row once per usage metric that applies to it.
WITH usage_rows AS (
    SELECT * FROM labelled_pod_days
    UNION ALL BY NAME SELECT * FROM labelled_volume_days
    UNION ALL BY NAME SELECT *, date_trunc('month', usage_date)::DATE AS usage_month FROM cluster_unallocated_capacity
), measured AS (
    SELECT source_id, usage_date, usage_month, namespace, node, labels, label_list,
        unnest(['cpu_core_usage_per_hour', 'cpu_core_request_per_hour', 'cpu_core_effective_usage_per_hour',
            'memory_gb_usage_per_hour', 'memory_gb_request_per_hour', 'memory_gb_effective_usage_per_hour',
            'storage_gb_usage_per_month', 'storage_gb_request_per_month']) AS metric,
        unnest([cpu_usage_hours, cpu_request_hours, cpu_effective_hours, memory_usage_hours, memory_request_hours,
            memory_effective_hours, usage_gib_months, request_gib_months]) AS measure
    FROM usage_rows
)
SELECT * FROM measured WHERE measure IS NOT NULL AND namespace IS NOT NULL
