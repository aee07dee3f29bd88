WITH priced AS (
    SELECT source_id, usage_date, namespace, node, cost_type, metric, tag_key, tag_value,
        coalesce(by_value[tag_value], default_rate) * CASE metric
            WHEN 'node_cost_per_month' THEN 1 / day(last_day(usage_date))
            WHEN 'node_core_cost_per_month' THEN cpu_cores / day(last_day(usage_date))
            WHEN 'node_core_cost_per_hour' THEN cpu_capacity_hours END AS price,
        sum(if(distribution = 'memory' AND metric <> 'node_core_cost_per_hour',
            memory_effective_hours / nullif(memory_capacity_hours, 0),
            cpu_effective_hours / nullif(cpu_capacity_hours, 0))) AS share
    FROM (SELECT *, unnest(label_list).key AS tag_key, unnest(label_list).value AS tag_value FROM labelled_pod_days)
    JOIN label_rates USING (source_id, usage_month, tag_key)
    JOIN cluster_daily_capacity USING (source_id, usage_date, node)
    JOIN cost_sources USING (source_id)
    GROUP BY ALL
), charges AS (
    SELECT * EXCLUDE (price, share), price * share AS cost FROM priced
    UNION ALL
    SELECT source_id, usage_date, u.namespace, node, cost_type, metric, tag_key, tag_value,
        max(price) * (1 - sum(share))
    FROM priced JOIN cluster_unallocated_capacity u USING (source_id, usage_date, node)
    GROUP BY ALL
)
SELECT * FROM charges WHERE cost IS NOT NULL
