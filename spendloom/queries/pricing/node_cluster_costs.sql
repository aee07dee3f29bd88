SELECT h.source_id, usage_date, namespace, node, cost_type, metric, rate * CASE metric
    WHEN 'node_cost_per_month' THEN weight / node_capacity / day(last_day(usage_date))
    WHEN 'node_core_cost_per_month' THEN weight / node_capacity * cpu_cores / day(last_day(usage_date))
    WHEN 'cluster_cost_per_month' THEN weight / cluster_capacity / day(last_day(usage_date))
    WHEN 'cluster_cost_per_hour' THEN weight / cluster_capacity * if(node_size = 0, 0, node_capacity / node_size)
    ELSE weight / node_capacity * cpu_capacity_hours END AS cost
FROM node_holders h
JOIN effective_rates r ON r.source_id = h.source_id AND r.usage_month = date_trunc('month', h.usage_date)
WHERE rate_kind = 'plain' AND node_capacity <> 0 AND cluster_capacity <> 0
    AND metric IN ('node_cost_per_month', 'node_core_cost_per_month', 'cluster_cost_per_month', 'cluster_cost_per_hour',
        'node_core_cost_per_hour', 'cluster_core_cost_per_hour')
