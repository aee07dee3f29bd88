SELECT source_id, source_name, usage_month, sum(COLUMNS('_effective_hours$')),
    source_id IN (SELECT cluster_source_id FROM cluster_infrastructure_map) AS is_hosted
FROM pod_lines JOIN cost_sources USING (source_id) ANTI JOIN effective_rates USING (source_id, usage_month)
WHERE provider_type = 'Cluster' AND NOT pending_delete
GROUP BY 1, 2, 3
