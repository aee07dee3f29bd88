SELECT source_id, date_trunc('month', usage_date)::DATE AS usage_month, node, vendor, model,
    if(profile IS NULL, 'dedicated', 'MIG') AS gpu_mode, count(DISTINCT gpu_uuid) AS device_count,
    count(DISTINCT mig_instance_id) AS instance_count, count(DISTINCT namespace) AS project_count,
    sum(uptime_hours) AS uptime_hours,
    list_sort(list_distinct(list(CASE WHEN slices IS NOT NULL THEN lower(trim(profile)) END))) AS profiles,
    max(slice_memory_mib) * 0.001048576::DOUBLE AS slice_memory_gb
FROM gpu_daily_usage
GROUP BY ALL
