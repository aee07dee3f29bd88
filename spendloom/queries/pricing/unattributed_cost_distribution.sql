WITH pools (namespace, rate_type) AS (
    VALUES ('Storage unattributed', 'unattributed_storage'), ('Network unattributed', 'unattributed_network')
), users AS (
    SELECT *, sum(weight) OVER (PARTITION BY source_id, usage_date) AS whole
    FROM project_weights ANTI JOIN pools USING (namespace)
), members AS (
    SELECT source_id, usage_date, rate_type, namespace, sum(raw_cost + markup_cost) AS cost
    FROM cluster_infrastructure_costs JOIN pools USING (namespace)
    SEMI JOIN (SELECT * FROM users WHERE whole > 0) USING (source_id, usage_date)
    GROUP BY ALL
), moved AS (
    SELECT source_id, usage_date, rate_type, namespace, -cost AS distributed_cost FROM members
    UNION ALL
    SELECT source_id, usage_date, rate_type, u.namespace, cost * weight / whole
    FROM members JOIN users u USING (source_id, usage_date)
)
SELECT * FROM moved WHERE abs(distributed_cost) > 1e-9
