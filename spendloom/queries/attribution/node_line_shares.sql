-- The fraction of each machine line that each holder of its nodes bears.
SELECT line_id, cluster_source_id, h.node, h.namespace,
    CASE WHEN node_capacity <> 0 THEN weight / node_capacity WHEN is_idle THEN 1 ELSE 0 END AS node_fraction,
    node_fraction / targets AS fraction
FROM matched_lines l
JOIN node_holders h ON h.source_id = l.cluster_source_id AND h.usage_date = l.usage_date AND h.node = l.target
WHERE kind = 'node' AND direction IS NULL
