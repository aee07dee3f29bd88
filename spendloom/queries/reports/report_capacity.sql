WITH used AS (
    SELECT source_id, usage_month, node, sum(COLUMNS('_hours$')) FROM pod_lines GROUP BY ALL
), offered AS (
    SELECT source_id, date_trunc('month', usage_date)::DATE AS usage_month, node, max(cpu_cores) AS cpu_cores,
        max(memory_gib) AS memory_gib, sum(COLUMNS('^(cpu|memory)_capacity_hours$'))
    FROM cluster_daily_capacity GROUP BY ALL
), resources AS (
    SELECT source_id, usage_month, node, unnest(['cpu', 'memory']) AS resource,
        unnest([cpu_usage_hours, memory_usage_hours]) AS usage_hours,
        unnest([cpu_request_hours, memory_request_hours]) AS request_hours,
        unnest([cpu_limit_hours, memory_limit_hours]) AS limit_hours,
        unnest([cpu_capacity_hours, memory_capacity_hours]) AS capacity_hours,
        unnest([cpu_cores, memory_gib]) AS capacity_count
    FROM used JOIN offered USING (source_id, usage_month, node)
), levels AS (
    SELECT source_id, usage_month, resource, node, sum(COLUMNS('_(hours|count)$'))
    FROM resources GROUP BY source_id, usage_month, resource, ROLLUP (node)
)
SELECT *, greatest(capacity_hours - greatest(usage_hours, request_hours), 0) AS capacity_unused,
    greatest(request_hours - usage_hours, 0) AS request_unused,
    100 * capacity_unused / if(capacity_hours > 0, capacity_hours, 1) AS capacity_unused_percent,
    100 * request_unused / if(capacity_hours > 0, capacity_hours, 1) AS request_unused_percent
FROM levels
