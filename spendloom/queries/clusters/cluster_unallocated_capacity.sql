SELECT source_id, usage_date, node,
    CASE WHEN t.node_role IN ('master', 'infra') THEN 'Platform unallocated' ELSE 'Worker unallocated' END AS namespace,
    max(cpu_capacity_hours) - sum(cpu_usage_hours) AS cpu_usage_hours,
    max(cpu_capacity_hours) - sum(cpu_request_hours) AS cpu_request_hours,
    max(cpu_capacity_hours) - sum(cpu_effective_hours) AS cpu_effective_hours,
    max(memory_capacity_hours) - sum(memory_usage_hours) AS memory_usage_hours,
    max(memory_capacity_hours) - sum(memory_request_hours) AS memory_request_hours,
    max(memory_capacity_hours) - sum(memory_effective_hours) AS memory_effective_hours
FROM pod_lines
JOIN cluster_daily_capacity USING (source_id, usage_date, node)
JOIN cluster_node_topology t USING (source_id, node)
GROUP BY source_id, usage_date, node, t.node_role
