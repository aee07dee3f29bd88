WITH used AS (
    SELECT source_id, usage_month, namespace, unnest(['cpu', 'memory']) AS resource,
        unnest(['cpu_core', 'memory_gb']) AS unit,
        unnest([cpu_usage_hours, memory_usage_hours]) AS usage_hours,
        unnest([cpu_request_hours, memory_request_hours]) AS request_hours,
        unnest([cpu_effective_hours, memory_effective_hours]) AS effective_hours
    FROM (SELECT source_id, usage_month, namespace, sum(COLUMNS('_hours$')) FROM pod_lines
        WHERE node IS NOT NULL GROUP BY ALL)
), priced AS (
    SELECT source_id, usage_month, namespace, resource, usage_hours, request_hours,
        usage_hours - request_hours AS delta_hours,
        coalesce(sum(rate * CASE metric WHEN unit || '_usage_per_hour' THEN usage_hours
            WHEN unit || '_request_per_hour' THEN request_hours
            WHEN unit || '_effective_usage_per_hour' THEN effective_hours END) FILTER (rate_kind = 'plain'), 0) AS cost
    FROM used LEFT JOIN effective_rates USING (source_id, usage_month)
    GROUP BY ALL
)
SELECT *, if(request_hours = 0, 0,
    floor(100 * usage_hours / request_hours + 0.5 + 1e-10))::BIGINT AS efficiency_percent,
    if(request_hours = 0, 0, greatest(cost * (1 - usage_hours / request_hours), 0)) AS wasted_cost
FROM priced
