SELECT cluster_source_id AS source_id, usage_date, namespace, node,
    sum(fraction * (if(l.provider_type = 'AWS', amortized, cost) * (1 + markup) + credit)) AS raw_cost,
    raw_cost * coalesce(max(s.markup_percent), 0) / 100 AS markup_cost,
    coalesce(sum(fraction * usage) FILTER (match_type = 'network' AND direction = 'IN'), 0) AS data_in_gb,
    coalesce(sum(fraction * usage) FILTER (match_type = 'network' AND direction = 'OUT'), 0) AS data_out_gb
FROM attributed_lines l LEFT JOIN cost_sources s ON s.source_id = l.cluster_source_id
GROUP BY cluster_source_id, usage_date, namespace, node
