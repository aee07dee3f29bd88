WITH users AS (
    SELECT *, sum(weight) OVER (PARTITION BY source_id, usage_date) AS whole FROM project_weights
    WHERE namespace NOT IN ('Platform unallocated', 'Worker unallocated')
), members AS (
    SELECT source_id, usage_date,
        if(namespace = 'Worker unallocated', 'worker_distributed', 'platform_distributed') AS rate_type,
        namespace, sum(total_cost - gpu_cost) AS cost
    FROM cluster_cost_model_run SEMI JOIN (SELECT * FROM users WHERE whole > 0) USING (source_id, usage_date)
    WHERE regexp_matches(namespace, '^(platform$|platform-|kube-|(Platform|Worker) unallocated$)')
    GROUP BY ALL
), moved AS (
    SELECT source_id, usage_date, rate_type, namespace, -cost AS distributed_cost FROM members
    UNION ALL
    SELECT source_id, usage_date, rate_type, u.namespace, sum(cost * weight / whole)
    FROM members JOIN users u USING (source_id, usage_date) GROUP BY ALL
)
SELECT * FROM moved WHERE abs(distributed_cost) > 1e-9
