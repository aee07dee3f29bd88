WITH facts AS (
    SELECT *, 'pod' AS row_kind FROM cluster_pod_daily_summary
    UNION ALL BY NAME SELECT *, 'storage' AS row_kind FROM cluster_storage_daily_summary
    UNION ALL BY NAME SELECT *, 'unallocated' AS row_kind FROM cluster_unallocated_capacity
)
SELECT source_id, usage_date, row_kind, count(*) AS row_count, count(DISTINCT namespace) AS namespace_count,
    count(DISTINCT node) AS node_count, count(*) FILTER (labels <> '') AS labelled_rows,
    coalesce(sum(cpu_effective_hours), 0) AS cpu_effective_hours,
    coalesce(sum(memory_effective_hours), 0) AS memory_effective_hours,
    coalesce(sum(usage_gib_months), 0) AS usage_gib_months
FROM facts
GROUP BY ALL
