WITH readings AS (
    SELECT 'pod_usage' AS table_name, namespace, pod, node, resource_id, node_role FROM pod_usage
    UNION ALL BY NAME SELECT 'storage_usage' AS table_name, namespace, pod, persistentvolumeclaim, persistentvolume,
        storageclass, csi_volume_handle FROM storage_usage
    UNION ALL BY NAME SELECT 'vm_usage' AS table_name, namespace, vm_name, node, resource_id, vm_instance_type, vm_os
        FROM vm_usage
    UNION ALL BY NAME SELECT 'gpu_usage' AS table_name, namespace, pod, node, gpu_uuid, gpu_vendor_name, gpu_model_name
        FROM gpu_usage
), cells AS (
    SELECT table_name, column_name, raw_value, count(*) AS row_count
    FROM readings UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
), signs (pattern) AS (
    VALUES ('[''"]\s*(OR|AND|UNION|SELECT|INSERT|UPDATE|DELETE|DROP|;|--)'), ('UNION\s+(ALL\s+)?SELECT'),
        ('SELECT\s+.+\s+FROM'), ('INSERT\s+INTO'), ('UPDATE\s+.+\s+SET'), ('DELETE\s+FROM'),
        ('DROP\s+(TABLE|DATABASE|INDEX)'), (';\s*(SELECT|INSERT|UPDATE|DELETE|DROP)'), ('(--|#)\s*$'), ('/\*.*\*/'),
        ('<(script|iframe|object|embed)[^>]*>'), ('</script>'), ('javascript:'), ('on\w+\s*='), ('<svg[^>]*onload'),
        ('data:\s*text/html'), ('expression\s*\(')
), examined AS (
    SELECT table_name, column_name, raw_value,
        EXISTS (SELECT 1 FROM signs WHERE regexp_matches(raw_value, pattern, 'i')) AS suspicious,
        length(raw_value) > CASE WHEN column_name IN ('resource_id', 'csi_volume_handle') THEN 512
            WHEN column_name = 'gpu_model_name' THEN 256
            WHEN column_name IN ('node_role', 'vm_instance_type', 'vm_os', 'gpu_uuid', 'gpu_vendor_name') THEN 128
            ELSE 253 END AS too_long,
        raw_value.replace(chr(0), '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace('"', '&quot;').replace('''', '&#x27;') AS sanitized,
        row_count
    FROM cells
)
SELECT * FROM examined WHERE suspicious OR too_long OR sanitized <> raw_value
