WITH lines (table_name, source_id, moment, amount, labels) AS (
    SELECT 'aws_line_items', source_id, lineitem_usagestartdate, lineitem_unblendedcost, resourcetags
    FROM aws_line_items
    UNION ALL SELECT 'pod_usage', source_id, interval_start, pod_usage_cpu_core_seconds, pod_labels FROM pod_usage
    UNION ALL SELECT 'storage_usage', source_id, interval_start, persistentvolumeclaim_usage_byte_seconds,
        persistentvolumeclaim_labels FROM storage_usage
)
SELECT table_name, source_id, (moment AT TIME ZONE 'UTC')::DATE AS usage_date, count(*) AS row_count,
    coalesce(sum(amount), 0) AS total, coalesce(sum(length(labels)), 0)::BIGINT AS label_chars
FROM lines
GROUP BY ALL
