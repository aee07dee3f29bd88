WITH readings AS (
    SELECT source_id, (interval_start AT TIME ZONE 'UTC')::DATE AS usage_date, nullif(node, '') AS node,
        nullif(namespace, '') AS namespace, nullif(pod, '') AS pod, nullif(gpu_uuid, '') AS gpu_uuid,
        CASE WHEN gpu_vendor_name = 'nvidia_com_gpu' THEN 'nvidia' ELSE nullif(gpu_vendor_name, '') END AS vendor,
        nullif(trim(regexp_replace(gpu_model_name, '[^A-Za-z0-9]+', ' ', 'g')), '') AS model,
        CASE WHEN coalesce(mig_profile, '') = '' THEN NULL WHEN model ILIKE '%A30%' THEN 4
            WHEN regexp_matches(model, '(?i)A100|H100|H200|B200') THEN 7
            WHEN model ILIKE '%RTX PRO 6000%' THEN 4 WHEN model ILIKE '%RTX PRO 5000%' THEN 2 END AS max_slices,
        CASE WHEN max_slices IS NOT NULL THEN mig_profile END AS profile,
        CASE WHEN max_slices IS NOT NULL THEN nullif(mig_instance_id, '') END AS instance_id,
        regexp_extract(lower(trim(profile)), '^(\d+)g\.(\d+)gb$', ['slices', 'gigabytes']) AS parts,
        coalesce(gpu_pod_uptime, 0) / 3600 AS hours
    FROM gpu_usage
)
SELECT source_id, usage_date, node, namespace, pod, gpu_uuid, instance_id AS mig_instance_id, max(vendor) AS vendor,
    max(model) AS model, max(profile) AS profile, max(try_cast(parts.slices AS INTEGER)) AS slices,
    max(max_slices) AS max_slices, max(try_cast(parts.gigabytes AS BIGINT) * 1024) AS slice_memory_mib,
    sum(hours) AS uptime_hours
FROM readings
GROUP BY ALL
