WITH places AS (
    SELECT source_id, usage_date, usage_month, namespace, node, unnest(['cpu', 'memory']) AS resource,
        unnest([sum(cpu_usage_hours), sum(memory_usage_hours)]) AS usage_hours,
        unnest([sum(cpu_request_hours), sum(memory_request_hours)]) AS request_hours
    FROM labelled_pod_days SEMI JOIN (SELECT * FROM cost_sources WHERE NOT pending_delete) USING (source_id)
    WHERE NOT regexp_matches(lower(coalesce(namespace, '')), 'platform|kube')
    GROUP BY 1, 2, 3, 4, 5
), charges AS (
    SELECT *, unnest(['cpu', 'memory']) AS resource, raw_cost + markup_cost AS cost FROM cluster_infrastructure_costs
    UNION ALL BY NAME SELECT *, split_part(metric, '_', 1) AS resource FROM cluster_usage_costs
    UNION ALL BY NAME SELECT *, split_part(metric, '_', 1) AS resource FROM tag_usage_costs
    UNION ALL BY NAME SELECT c.*, if(distribution = 'memory', 'memory', 'cpu') AS resource
    FROM node_cluster_costs c JOIN cost_sources USING (source_id)
), days AS (
    SELECT source_id, usage_month, usage_date, node, resource, sum(usage_hours) AS usage_hours,
        sum(request_hours) AS request_hours,
        sum((SELECT coalesce(sum(cost), 0) FROM charges c
            WHERE (c.source_id, c.usage_date, c.node, c.resource) = (p.source_id, p.usage_date, p.node, p.resource)
                AND c.namespace IS NOT DISTINCT FROM p.namespace)) AS cost
    FROM places p GROUP BY 1, 2, 3, 4, 5
), months AS (
    SELECT source_id, usage_month, node, resource, sum(usage_hours) AS usage_hours, sum(request_hours) AS request_hours,
        sum(if(resource = 'cpu', cpu_capacity_hours, memory_capacity_hours)) AS capacity_hours,
        sum(cost / if(exchange_rate > 0, exchange_rate, 1)) AS dollars
    FROM days JOIN cluster_daily_capacity USING (source_id, usage_date, node) JOIN cost_sources USING (source_id)
    GROUP BY ALL
), scored AS (
    SELECT * EXCLUDE (dollars), greatest(capacity_hours - greatest(usage_hours, request_hours), 0) AS capacity_unused,
        greatest(request_hours - usage_hours, 0) AS request_unused,
        100 * capacity_unused / if(capacity_hours > 0, capacity_hours, 1) AS capacity_unused_percent,
        100 * request_unused / if(capacity_hours > 0, capacity_hours, 1) AS request_unused_percent, dollars AS cost,
        if(request_hours = 0, 0, floor(100 * usage_hours / request_hours + 0.5 + 1e-10))::BIGINT AS efficiency_percent,
        if(request_hours = 0, 0, greatest(dollars * (1 - usage_hours / request_hours), 0)) AS wasted_cost
    FROM months
)
SELECT source_id, usage_month, node, resource,
    row_number() OVER (PARTITION BY usage_month, resource
        ORDER BY round(wasted_cost, 6) DESC, efficiency_percent, source_id, node)::INTEGER AS rank_no,
    * EXCLUDE (source_id, usage_month, node, resource)
FROM scored
