SELECT provider_type, cloud_source_id, cluster_source_id, usage_month, namespace, kind, tag_key,
    list_sort(list(DISTINCT tag_value)) AS tag_values
FROM attributed_lines JOIN line_entries USING (line_id)
GROUP BY ALL
