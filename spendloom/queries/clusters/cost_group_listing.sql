WITH rules (place, pattern, cost_group, is_default) AS (
    VALUES (1, 'platform-%', 'Platform', true), (2, 'kube-%', 'Platform', true), (3, 'platform', 'Platform', true),
        (4, '%-billing-%', 'Finance', false), (5, '%-ledger-%', 'Finance', false), (6, 'log-%', 'Operations', false),
        (7, '%-monitoring', 'Operations', false), (8, 'amber-%', 'Operations', false)
)
SELECT namespace, arg_min(cost_group, place) AS cost_group, arg_min(is_default, place) AS is_default,
    list_sort(list_distinct(list(nullif(source_name, '')))) AS clusters
FROM (SELECT DISTINCT source_id, namespace FROM pod_usage WHERE namespace <> '')
LEFT JOIN cost_sources USING (source_id)
LEFT JOIN rules ON namespace LIKE pattern
GROUP BY namespace
