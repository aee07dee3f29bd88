WITH switches AS (
    SELECT source_id, coalesce(len(price_lists), 0) > 0 AS is_priced, distribution IS NOT DISTINCT FROM 'memory' AS by_memory
    FROM (SELECT DISTINCT source_id FROM cluster_cost_model_run) LEFT JOIN cost_sources USING (source_id)
), members AS (
    SELECT source_id, usage_date, namespace, if(namespace = 'Worker unallocated', 'worker', 'platform') AS pool,
        sum(total_cost - gpu_cost) AS cost
    FROM cluster_cost_model_run JOIN switches USING (source_id)
    WHERE is_priced
        AND regexp_matches(namespace, '^(platform$|platform-|kube-|log-agents$|(Platform|Worker) unallocated$)|-gateway-')
    GROUP BY ALL
    UNION ALL
    SELECT source_id, usage_date, namespace, lower(split_part(namespace, ' ', 1)), sum(raw_cost + markup_cost)
    FROM cluster_infrastructure_costs JOIN switches USING (source_id)
    WHERE (NOT is_priced OR by_memory) AND namespace IN ('Storage unattributed', 'Network unattributed')
    GROUP BY ALL
), users AS (
    SELECT *, sum(weight) OVER (PARTITION BY source_id, usage_date, pool) AS whole
    FROM (SELECT *, unnest(['platform', 'worker', 'storage', 'network']) AS pool FROM project_weights)
    WHERE NOT regexp_matches(namespace, '^log-agents$|-gateway-') AND NOT regexp_matches(namespace,
        if(pool IN ('platform', 'worker'), '^(Platform|Worker) unallocated$', '^(Storage|Network) unattributed$'))
    QUALIFY whole > 0
), moved AS (
    SELECT source_id, usage_date, namespace, pool, -cost AS amount
    FROM members SEMI JOIN users USING (source_id, usage_date, pool)
    UNION ALL
    SELECT source_id, usage_date, u.namespace, pool, sum(cost * weight / whole)
    FROM members JOIN users u USING (source_id, usage_date, pool) GROUP BY ALL
    UNION ALL
    SELECT source_id, usage_date, namespace, 'gpu', distributed_cost
    FROM gpu_cost_distribution JOIN switches USING (source_id) WHERE is_priced AND by_memory
), booked AS (
    SELECT * FROM moved WHERE abs(amount) > 1e-9
    UNION ALL SELECT source_id, usage_date, namespace, 'own', total_cost FROM cluster_cost_model_run
)
SELECT source_id, usage_date, namespace, sum(if(pool = 'own', amount, 0)) AS total_cost,
    sum(if(pool = 'platform', amount, 0)) AS platform_distributed,
    sum(if(pool = 'worker', amount, 0)) AS worker_distributed,
    sum(if(pool = 'storage', amount, 0)) AS storage_distributed,
    sum(if(pool = 'network', amount, 0)) AS network_distributed,
    sum(if(pool = 'gpu', amount, 0)) AS gpu_distributed, sum(amount) AS distributed_total
FROM booked
GROUP BY ALL
