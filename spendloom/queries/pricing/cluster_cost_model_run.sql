WITH charges AS (
    SELECT * FROM cluster_infrastructure_costs
    UNION ALL BY NAME SELECT * FROM cluster_usage_costs
    UNION ALL BY NAME SELECT * FROM node_cluster_costs
    UNION ALL BY NAME SELECT * FROM claim_monthly_costs
    UNION ALL BY NAME SELECT * FROM tag_usage_costs
    UNION ALL BY NAME SELECT * FROM node_tag_costs
    UNION ALL BY NAME SELECT * FROM project_tag_costs
    UNION ALL BY NAME SELECT * FROM vm_costs
    UNION ALL BY NAME SELECT *, true AS is_gpu FROM gpu_costs
    UNION ALL BY NAME SELECT *, true AS is_gpu FROM gpu_unallocated_costs
), places AS (
    SELECT source_id, usage_date, namespace, node, coalesce(sum(raw_cost), 0) AS raw_cost,
        coalesce(sum(markup_cost), 0) AS markup_cost,
        coalesce(sum(cost) FILTER (cost_type = 'Infrastructure'), 0) AS infrastructure_cost,
        coalesce(sum(cost) FILTER (cost_type = 'Supplementary'), 0) AS supplementary_cost,
        coalesce(sum(cost) FILTER (is_gpu AND cost_type IN ('Infrastructure', 'Supplementary')), 0) AS gpu_cost
    FROM charges GROUP BY ALL
)
SELECT *, raw_cost + markup_cost + infrastructure_cost + supplementary_cost AS total_cost FROM places
