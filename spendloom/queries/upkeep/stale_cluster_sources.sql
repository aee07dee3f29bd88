WITH arrivals AS (
    SELECT source_id, landed_at FROM report_files
    UNION SELECT source_id, landed_at FROM pod_usage
    UNION SELECT source_id, landed_at FROM storage_usage
    UNION SELECT source_id, landed_at FROM cluster_labels
    UNION SELECT source_id, landed_at FROM vm_usage
    UNION SELECT source_id, landed_at FROM gpu_usage
)
SELECT s.source_id, source_name, max(landed_at AT TIME ZONE 'UTC') AS last_delivery,
    (DATE '2024-03-15' - last_delivery::DATE)::INTEGER AS silent_days
FROM cost_sources s
LEFT JOIN arrivals a ON a.source_id = s.source_id AND landed_at < TIMESTAMPTZ '2024-03-16 00:00:00+00'
WHERE s.provider_type = 'Cluster' AND NOT pending_delete
GROUP BY 1, 2
HAVING coalesce(silent_days > 3, true)
