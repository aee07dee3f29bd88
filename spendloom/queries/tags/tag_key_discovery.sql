WITH texts (provider_type, json) AS (
    SELECT provider_type, tags_json FROM billed_lines
    UNION SELECT 'Cluster', pod_labels FROM pod_usage
    UNION SELECT 'Cluster', unnest([persistentvolume_labels, persistentvolumeclaim_labels]) FROM storage_usage
    UNION SELECT 'Cluster', labels FROM cluster_labels
), unknown_keys AS (
    SELECT provider_type, key AS tag_key FROM texts JOIN json_entries USING (json) WHERE key <> ''
    EXCEPT SELECT provider_type, tag_key FROM tag_keys
)
SELECT provider_type, tag_key, enabled, false AS is_new FROM tag_keys
UNION ALL
SELECT provider_type, tag_key, provider_type IN ('AWS', 'Azure')
    AND row_number() OVER (ORDER BY provider_type, tag_key) + (SELECT count(*) FROM tag_keys WHERE enabled) <= 200, true
FROM unknown_keys
