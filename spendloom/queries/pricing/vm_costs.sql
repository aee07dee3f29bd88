WITH machines AS (
    SELECT source_id, usage_date, usage_month, namespace, vm_name, sum(hours) AS hours, max(cores) AS cores,
        first(node ORDER BY interval_start DESC, node DESC NULLS LAST) AS node
    FROM machine_lines GROUP BY ALL
), labelled AS (
    SELECT source_id, usage_date, namespace, map_from_entries(label_list)['vm_kubevirt_io_name'] AS vm_name,
        label.key AS tag_key, max(label.value) AS value
    FROM (SELECT *, unnest(label_list) AS label FROM labelled_pod_days) GROUP BY ALL
), rated AS (
    SELECT m.*, cost_type, metric, tag_key, rate
    FROM machines m JOIN effective_rates USING (source_id, usage_month) WHERE rate_kind = 'plain'
    UNION ALL
    SELECT m.*, cost_type, metric, tag_key, coalesce(by_value[value], default_rate)
    FROM machines m
    JOIN labelled USING (source_id, usage_date, namespace, vm_name)
    JOIN label_rates USING (source_id, usage_month, tag_key)
)
SELECT source_id, usage_date, namespace, vm_name, cost_type, metric, tag_key, node, rate * CASE metric
    WHEN 'vm_cost_per_hour' THEN hours WHEN 'vm_core_cost_per_hour' THEN hours * cores
    WHEN 'vm_cost_per_month' THEN 1 / day(last_day(usage_date))
    WHEN 'vm_core_cost_per_month' THEN cores / day(last_day(usage_date)) END AS cost
FROM rated
WHERE cost IS NOT NULL
