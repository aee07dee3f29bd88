SELECT source_id, usage_date, namespace, node, count(*) AS line_count, count(DISTINCT pod) AS pod_count,
    sum(COLUMNS('_usage_hours$')), sum(COLUMNS('_effective_hours$')), max(moment) AS last_interval
FROM pod_lines
GROUP BY ALL
