SELECT 'cluster' AS resource_type, cluster_id AS item,
    coalesce(max(nullif(source_name, '')), cluster_id) AS item_alias,
    list_sort(list_distinct(list(m.provider_type))) AS item_values
FROM cost_sources s LEFT JOIN cluster_infrastructure_map m ON m.cluster_source_id = s.source_id
WHERE cluster_id <> '' AND source_id IN (SELECT source_id FROM pod_usage)
GROUP BY cluster_id
UNION ALL
SELECT DISTINCT 'org_unit', org_unit_id, NULL, [] FROM org_units WHERE org_unit_id <> ''
UNION ALL
SELECT 'cost_category', tag_key, NULL, list_sort(list(DISTINCT tag_value))
FROM line_entries
WHERE kind = 'cost_category' AND tag_key NOT IN ('', 'Budget Line')
GROUP BY tag_key
