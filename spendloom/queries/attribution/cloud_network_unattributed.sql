SELECT provider_type, cloud_source_id, cluster_source_id, usage_date, target AS node, direction,
    'Network unattributed' AS namespace, sum(usage / targets) AS gigabytes, sum(cost / targets) AS cost
FROM matched_lines
WHERE kind = 'node' AND direction IS NOT NULL
GROUP BY ALL
