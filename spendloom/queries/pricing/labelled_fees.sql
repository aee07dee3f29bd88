-- The fees for nodes, machines, claims and GPUs, each under the labels of what it was charged for.
WITH node_shares AS (
    SELECT source_id, usage_date, namespace, node, labels, cost_type,
        coalesce(by_value[tag_value], default_rate) * CASE metric
            WHEN 'node_cost_per_month' THEN 1 / day(last_day(usage_date))
            WHEN 'node_core_cost_per_month' THEN cpu_cores / day(last_day(usage_date))
            WHEN 'node_core_cost_per_hour' THEN cpu_capacity_hours END
        * if(distribution = 'memory' AND metric <> 'node_core_cost_per_hour',
            memory_effective_hours / nullif(memory_capacity_hours, 0),
            cpu_effective_hours / nullif(cpu_capacity_hours, 0)) AS cost, metric, tag_key, tag_value
    FROM (SELECT *, unnest(label_list).key AS tag_key, unnest(label_list).value AS tag_value FROM labelled_pod_days)
    JOIN label_rates USING (source_id, usage_month, tag_key)
    JOIN cluster_daily_capacity USING (source_id, usage_date, node)
    JOIN cost_sources USING (source_id)
), idle_shares AS (
    SELECT source_id, usage_date, u.namespace, node, tag_key || '=' || tag_value AS labels, cost_type, cost
    FROM (SELECT * FROM node_tag_costs UNION ALL BY NAME SELECT * EXCLUDE (labels) REPLACE (-cost AS cost) FROM node_shares)
    JOIN cluster_unallocated_capacity u USING (source_id, usage_date, node)
), fees AS MATERIALIZED (
    SELECT row_number() OVER () AS fee_id, * FROM (
        SELECT *, 'machine ' || vm_name AS owner, 'vm_kubevirt_io_name=' || vm_name AS fallback FROM vm_costs
        UNION ALL BY NAME SELECT *, 'claim ' || claim AS owner, '' AS fallback FROM claim_monthly_costs
    )
), holders AS (
    SELECT source_id, usage_date, namespace, 'machine ' || map_from_entries(label_list)['vm_kubevirt_io_name'] AS owner,
        labels, label_list
    FROM labelled_pod_days
    UNION
    SELECT source_id, usage_date, namespace, 'claim ' || claim, labels, label_list
    FROM labelled_volume_days WHERE capacity_gib_months <> 0
), bearers AS (
    SELECT *, map_from_entries(label_list)[tag_key] AS own_value
    FROM fees LEFT JOIN holders USING (source_id, usage_date, namespace, owner)
    QUALIFY own_value IS NOT DISTINCT FROM max(own_value) OVER (PARTITION BY fee_id)
), gpu_layers AS (
    SELECT DISTINCT p.source_id, p.usage_date, p.namespace, p.node, p.pod, p.pod_labels,
        unnest([n.json, s.json, p.pod_labels]) AS json, unnest([1, 2, 3]) AS layer
    FROM pod_lines p
    SEMI JOIN gpu_daily_usage USING (source_id, usage_date, namespace, node, pod)
    LEFT JOIN day_labels n
        ON (n.source_id, n.usage_date, n.kind, n.entity) = (p.source_id, p.usage_date, 'node', p.node)
    LEFT JOIN day_labels s
        ON (s.source_id, s.usage_date, s.kind, s.entity) = (p.source_id, p.usage_date, 'namespace', p.namespace)
), gpu_entries AS (
    SELECT * EXCLUDE (json, layer, value), arg_max(value, layer) AS value
    FROM gpu_layers JOIN cluster_label_entries USING (json) GROUP BY ALL
), gpu_pods AS (
    SELECT source_id, usage_date, namespace, node, pod, max(labels) AS labels
    FROM (SELECT * EXCLUDE (key, value), string_agg(key || '=' || value, '|' ORDER BY key) AS labels
        FROM gpu_entries GROUP BY ALL)
    GROUP BY ALL
)
SELECT source_id, usage_date, namespace, node, labels, cost_type, cost FROM node_shares
UNION ALL SELECT * FROM idle_shares
UNION ALL
SELECT source_id, usage_date, namespace, node, coalesce(labels, fallback, ''), cost_type,
    cost / count(*) OVER (PARTITION BY fee_id)
FROM bearers
UNION ALL
SELECT g.source_id, usage_date, namespace, node, coalesce(labels, ''), cost_type,
    coalesce(by_value[model], default_rate) / day(last_day(usage_date)) * uptime_hours / 24
        * coalesce(slices / max_slices, 1)
FROM gpu_daily_usage g
LEFT JOIN gpu_pods USING (source_id, usage_date, namespace, node, pod)
JOIN label_rates r ON r.source_id = g.source_id AND r.usage_month = date_trunc('month', usage_date)
    AND metric = 'gpu_cost_per_month' AND starts_with(vendor, tag_key)
