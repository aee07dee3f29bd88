WITH nodes AS (
    SELECT source_id, usage_date, entity AS node, hours, map(list(key), list(value)) AS label
    FROM day_labels JOIN json_entries USING (json) WHERE kind = 'node' GROUP BY ALL
), used AS (
    SELECT source_id, usage_date, node, max(max_slices) AS most, sum(uptime_hours * coalesce(slices, 1)) AS used_hours
    FROM gpu_daily_usage GROUP BY ALL
), idle AS (
    SELECT source_id, usage_date, date_trunc('month', usage_date)::DATE AS usage_month, node, coalesce(most, 1) AS m,
        nullif(trim(regexp_replace(label['nvidia_com_gpu_product'], '[^A-Za-z0-9]+', ' ', 'g')), '') AS model,
        hours * try_cast(label['nvidia_com_gpu_count'] AS INTEGER)
            * if(lower(trim(label['nvidia_com_mig_strategy'])) = 'single', 1, m) - coalesce(used_hours,
                0) AS idle_slice_hours
    FROM nodes LEFT JOIN used USING (source_id, usage_date, node)
    WHERE label['nvidia_com_gpu_present'] = 'True' AND regexp_full_match(label['nvidia_com_gpu_count'], '\d+')
)
SELECT source_id, usage_date, node, cost_type, 'GPU unallocated' AS namespace, model, idle_slice_hours,
    coalesce(by_value[model], default_rate) * idle_slice_hours / (day(last_day(usage_date)) * 24 * m) AS cost
FROM idle JOIN label_rates USING (source_id, usage_month)
WHERE metric = 'gpu_cost_per_month' AND tag_key = 'nvidia' AND idle_slice_hours > 1e-9 AND cost IS NOT NULL
