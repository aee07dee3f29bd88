SELECT provider_type, source_id AS cloud_source_id, cluster_source_id, usage_date, resource, namespace,
    max(s.fraction) AS fraction, sum(s.fraction * cost) AS cost
FROM billed_lines JOIN volume_line_shares s USING (line_id)
GROUP BY ALL
