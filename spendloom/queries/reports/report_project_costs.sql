WITH amounts AS (
    SELECT * FROM cluster_cost_model_run
    UNION ALL BY NAME SELECT * FROM platform_worker_distribution
    UNION ALL BY NAME SELECT * FROM unattributed_cost_distribution
    UNION ALL BY NAME SELECT * FROM gpu_cost_distribution
), converted AS (
    SELECT *, if(exchange_rate > 0, exchange_rate, 1) AS per_dollar FROM amounts LEFT JOIN cost_sources
        USING (source_id)
)
SELECT date_trunc('month', usage_date)::DATE AS usage_month, namespace,
    CASE WHEN regexp_matches(namespace, '^(platform$|platform-|kube-)') THEN 'default'
        WHEN namespace IN ('Platform unallocated', 'Worker unallocated', 'GPU unallocated') THEN 'unallocated'
        WHEN namespace IN ('Storage unattributed', 'Network unattributed') THEN 'unattributed'
        ELSE 'project' END AS classification,
    coalesce(sum((raw_cost + markup_cost + infrastructure_cost) / per_dollar), 0) AS infra_total,
    coalesce(sum(supplementary_cost / per_dollar), 0) AS supplementary_total,
    infra_total + supplementary_total AS cost_total,
    cost_total + coalesce(sum(distributed_cost / per_dollar), 0) AS distributed_total,
    count(DISTINCT source_id) AS cluster_count
FROM converted
GROUP BY 1, 2
