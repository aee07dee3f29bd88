SELECT g.source_id, usage_date, namespace, node, model, cost_type, tag_key, sum(uptime_hours) AS uptime_hours,
    sum(coalesce(by_value[model], default_rate) / day(last_day(usage_date)) * uptime_hours / 24
        * coalesce(slices / max_slices, 1)) AS cost
FROM gpu_daily_usage g
JOIN label_rates r ON r.source_id = g.source_id AND r.usage_month = date_trunc('month', g.usage_date)
WHERE metric = 'gpu_cost_per_month' AND starts_with(vendor, tag_key)
GROUP BY ALL
HAVING cost IS NOT NULL
