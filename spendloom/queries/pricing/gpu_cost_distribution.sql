WITH pools AS (
    SELECT source_id, usage_date, node, sum(cost) AS pool FROM gpu_unallocated_costs
    WHERE usage_date < '2024-03-01' GROUP BY ALL
), weights AS (
    SELECT source_id, usage_date, node, namespace, sum(uptime_hours * coalesce(slices, max_slices, 1)) AS weight
    FROM gpu_daily_usage GROUP BY ALL
), shared AS (
    SELECT *, sum(weight) OVER (PARTITION BY source_id, usage_date, node) AS whole
    FROM pools JOIN weights USING (source_id, usage_date, node)
), moved AS (
    SELECT source_id, usage_date, node, namespace, pool * weight / whole AS distributed_cost FROM shared WHERE whole > 0
    UNION SELECT source_id, usage_date, node, 'GPU unallocated', -pool FROM shared WHERE whole > 0
)
SELECT * FROM moved WHERE abs(distributed_cost) > 1e-9
