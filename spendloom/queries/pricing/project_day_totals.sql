-- Each project's daily usage and cost, before and after platform, worker and GPU cost are distributed.
WITH facts AS (
    SELECT * FROM cluster_pod_daily_summary
    UNION ALL BY NAME SELECT * FROM cluster_storage_daily_summary
    UNION ALL BY NAME SELECT * FROM cluster_unallocated_capacity
    UNION ALL BY NAME SELECT * FROM cluster_cost_model_run
    UNION ALL BY NAME SELECT * FROM platform_worker_distribution
    UNION ALL BY NAME SELECT * FROM gpu_cost_distribution
)
SELECT source_id, usage_date, namespace, coalesce(sum(cpu_effective_hours), 0) AS cpu_effective_hours,
    coalesce(sum(memory_effective_hours), 0) AS memory_effective_hours,
    coalesce(sum(usage_gib_months), 0) AS usage_gib_months, coalesce(sum(total_cost), 0) AS total_cost,
    coalesce(sum(total_cost), 0) + coalesce(sum(distributed_cost), 0) AS distributed_total
FROM facts
WHERE namespace IS NOT NULL
GROUP BY ALL
