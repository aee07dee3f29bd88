WITH charges AS (
    SELECT *, 'usage' AS rate_type FROM cluster_usage_costs
    UNION ALL BY NAME SELECT *, 'label_usage' AS rate_type FROM tag_usage_costs
    UNION ALL BY NAME SELECT *, 'node_and_cluster' AS rate_type FROM node_cluster_costs
    UNION ALL BY NAME SELECT *, 'node_label' AS rate_type FROM node_tag_costs
    UNION ALL BY NAME SELECT *, 'project_label' AS rate_type, 'project_per_month' AS metric FROM project_tag_costs
    UNION ALL BY NAME SELECT *, 'claim' AS rate_type, 'pvc_cost_per_month' AS metric FROM claim_monthly_costs
    UNION ALL BY NAME SELECT *, 'virtual_machine' AS rate_type FROM vm_costs
    UNION ALL BY NAME SELECT *, 'gpu_used' AS rate_type, 'gpu_cost_per_month' AS metric FROM gpu_costs
    UNION ALL BY NAME SELECT *, 'gpu_idle' AS rate_type, 'gpu_cost_per_month' AS metric FROM gpu_unallocated_costs
), moved AS (
    SELECT * FROM platform_worker_distribution
    UNION ALL BY NAME SELECT * FROM unattributed_cost_distribution
    UNION ALL BY NAME SELECT *, 'gpu_distributed' AS rate_type FROM gpu_cost_distribution
), items AS (
    SELECT *, 'rate' AS category FROM charges WHERE cost_type IN ('Infrastructure', 'Supplementary')
    UNION ALL BY NAME SELECT *, 'overhead' AS category, distributed_cost AS cost FROM moved
    UNION ALL BY NAME
    SELECT *, 'cloud' AS rate_type, unnest(['raw', 'markup']) AS category, unnest([raw_cost, markup_cost]) AS cost
    FROM cluster_infrastructure_costs
)
SELECT source_id, date_trunc('month', usage_date)::DATE AS usage_month, namespace, category, rate_type, metric,
    cost_type, tag_key, sum(cost) AS cost
FROM items
GROUP BY ALL
