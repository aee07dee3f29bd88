-- Every row of the eight line tables with its time and the month that it is stored under.
WITH lines (table_name, source_id, moment, landed_at, invoice_month) AS (
    SELECT 'gcp_line_items', source_id, usage_start_time, landed_at, invoice_month FROM gcp_line_items
    UNION ALL SELECT 'aws_line_items', source_id, lineitem_usagestartdate, landed_at, NULL FROM aws_line_items
    UNION ALL SELECT 'azure_line_items', source_id, usage_time, landed_at, NULL FROM azure_line_items
    UNION ALL SELECT 'pod_usage', source_id, interval_start, landed_at, NULL FROM pod_usage
    UNION ALL SELECT 'storage_usage', source_id, interval_start, landed_at, NULL FROM storage_usage
    UNION ALL SELECT 'cluster_labels', source_id, interval_start, landed_at, NULL FROM cluster_labels
    UNION ALL SELECT 'vm_usage', source_id, interval_start, landed_at, NULL FROM vm_usage
    UNION ALL SELECT 'gpu_usage', source_id, interval_start, landed_at, NULL FROM gpu_usage
)
SELECT table_name, source_id, moment AT TIME ZONE 'UTC' AS line_time, landed_at AT TIME ZONE 'UTC' AS landed,
    coalesce(invoice_month, strftime(line_time, '%Y%m')) AS stored_month
FROM lines
