SELECT provider_type, source_id AS cloud_source_id, cluster_source_id, usage_date, namespace, data_source,
    sum(fraction * cost) AS cost
FROM billed_lines JOIN tag_line_shares USING (line_id)
GROUP BY ALL
