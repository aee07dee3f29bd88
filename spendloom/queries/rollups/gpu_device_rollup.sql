WITH priced AS (
    SELECT *, (SELECT sum(coalesce(by_value[g.model], default_rate)) FROM label_rates r
        WHERE r.source_id = g.source_id AND r.usage_month = date_trunc('month', g.usage_date)
            AND metric = 'gpu_cost_per_month' AND starts_with(g.vendor, tag_key)) AS rate
    FROM gpu_daily_usage g
)
SELECT source_id, usage_date, node, namespace, vendor, model, gpu_uuid, mig_instance_id, profile,
    if(profile IS NULL, 'dedicated', 'MIG') AS gpu_mode, max(slices) AS slices, max(max_slices) AS max_slices,
    sum(uptime_hours) AS uptime_hours,
    coalesce(sum(rate / day(last_day(usage_date)) * uptime_hours / 24 * coalesce(slices / max_slices, 1)), 0) AS cost
FROM priced
GROUP BY ALL
