-- Every volume reading with a line_id, in GiB and GiB-months.
SELECT row_number() OVER () AS line_id, source_id, (interval_start AT TIME ZONE 'UTC')::DATE AS usage_date,
    date_trunc('month', usage_date)::DATE AS usage_month,
    nullif(namespace, '') AS namespace, nullif(pod, '') AS pod, nullif(persistentvolumeclaim, '') AS claim,
    nullif(persistentvolume, '') AS volume, nullif(storageclass, '') AS storageclass,
    nullif(csi_volume_handle, '') AS handle, persistentvolume_labels, persistentvolumeclaim_labels,
    coalesce(persistentvolumeclaim_capacity_bytes, 0) / 2 ^ 30 AS capacity_gib,
    2 ^ 30 * 86400 * day(last_day(usage_date)) AS divisor,
    coalesce(persistentvolumeclaim_capacity_byte_seconds, 0) / divisor AS capacity_gib_months,
    coalesce(volume_request_storage_byte_seconds, 0) / divisor AS request_gib_months,
    coalesce(persistentvolumeclaim_usage_byte_seconds, 0) / divisor AS usage_gib_months
FROM storage_usage
