-- The effective hours of each project and of the idle rest on a node, in the resource that its cluster shares cost by.
WITH holders AS (
    SELECT *, false AS is_idle FROM pod_lines
    UNION ALL BY NAME SELECT *, true AS is_idle FROM cluster_unallocated_capacity
)
SELECT source_id, usage_date, node, namespace, bool_or(is_idle) AS is_idle, c.cpu_cores, c.cpu_capacity_hours,
    sum(if(distribution = 'memory', memory_effective_hours, cpu_effective_hours)) AS weight,
    if(distribution = 'memory', memory_capacity_hours, cpu_capacity_hours) AS node_capacity,
    if(distribution = 'memory', cluster_memory_capacity_hours, cluster_cpu_capacity_hours) AS cluster_capacity,
    if(distribution = 'memory', c.memory_gib, c.cpu_cores) AS node_size
FROM holders
JOIN cluster_daily_capacity c USING (source_id, usage_date, node)
LEFT JOIN cost_sources USING (source_id)
GROUP BY ALL
