SELECT source_id, date_trunc('month', usage_date)::DATE AS usage_month, node, vendor, model,
    lower(trim(profile)) AS profile, max(slices) AS slices, max(max_slices) AS max_slices,
    max(slice_memory_mib) / 1024 AS memory_gib, count(DISTINCT gpu_uuid || '/' || mig_instance_id) AS instance_count,
    sum(uptime_hours) AS uptime_hours
FROM gpu_daily_usage g
WHERE g.slices IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
