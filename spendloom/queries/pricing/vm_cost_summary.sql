WITH shares AS (
    SELECT source_id, usage_date, usage_month, namespace,
        map_from_entries(label_list)['vm_kubevirt_io_name'] AS vm_name,
        if(distribution = 'memory', memory_effective_hours, cpu_effective_hours) AS weight,
        weight / nullif(sum(weight) OVER (PARTITION BY source_id, usage_date, namespace), 0) AS share
    FROM labelled_pod_days LEFT JOIN cost_sources USING (source_id)
), parts (source_id, usage_month, namespace, vm_name, part, cost) AS (
    SELECT source_id, date_trunc('month', usage_date)::DATE, namespace, vm_name, 'machine', cost FROM vm_costs
    UNION ALL
    SELECT source_id, usage_month, namespace, vm_name, 'overhead', share * distributed_cost
    FROM shares JOIN platform_worker_distribution USING (source_id, usage_date, namespace)
    UNION ALL
    SELECT source_id, usage_month, namespace, map_from_entries(label_list)['vm_kubevirt_io_name'], 'usage',
        measure * rate
    FROM metered_quantities JOIN effective_rates USING (source_id, usage_month, metric)
    WHERE rate_kind = 'plain' AND metric NOT LIKE 'storage%'
    UNION ALL
    SELECT source_id, usage_month, namespace, vm_name, 'storage', cost
    FROM (SELECT *, unnest(claims).claim AS claim FROM report_virtual_machines)
    JOIN claim_monthly_costs USING (source_id, namespace, claim)
    WHERE date_trunc('month', usage_date) = usage_month
)
SELECT source_id, usage_month, namespace, vm_name,
    coalesce(sum(cost) FILTER (part = 'machine'), 0) AS machine_cost,
    coalesce(sum(cost) FILTER (part = 'overhead'), 0) AS overhead_cost,
    coalesce(sum(cost) FILTER (part = 'usage'), 0) AS usage_cost,
    coalesce(sum(cost) FILTER (part = 'storage'), 0) AS storage_cost, coalesce(sum(cost), 0) AS total_cost
FROM report_virtual_machines LEFT JOIN parts USING (source_id, usage_month, namespace, vm_name)
GROUP BY ALL
