WITH members AS (
    SELECT unnest(['cost', 'cost_by_project', 'cost_by_node']) AS rollup_name, source_id, usage_date, namespace, node,
        total_cost
    FROM cluster_cost_model_run
    UNION ALL BY NAME
    SELECT unnest(['pod', 'pod_by_project', 'pod_by_node']) AS rollup_name, source_id, usage_date, namespace, node,
        cpu_usage_hours, cpu_request_hours, memory_usage_hours, memory_request_hours
    FROM cluster_pod_daily_summary
    UNION ALL BY NAME
    SELECT unnest(['network', 'network_by_project', 'network_by_node']) AS rollup_name, source_id, usage_date,
        namespace,
        node, data_in_gb, data_out_gb
    FROM cluster_infrastructure_costs WHERE namespace = 'Network unattributed'
    UNION ALL BY NAME
    SELECT unnest(['volume', 'volume_by_project']) AS rollup_name, source_id, usage_date, namespace, claim,
        storageclass,
        usage_gib_months, request_gib_months
    FROM cluster_storage_daily_summary WHERE claim IS NOT NULL
)
SELECT rollup_name, source_id, usage_date, if(rollup_name LIKE '%_by_project', namespace, NULL) AS namespace,
    if(rollup_name LIKE '%_by_node', node, NULL) AS node, claim, storageclass, sum(COLUMNS('_(cost|hours|gb|months)$'))
FROM members
GROUP BY 1, 2, 3, 4, 5, 6, 7
