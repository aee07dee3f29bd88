WITH uses AS (
    SELECT *, unnest(tag_values) AS tag_value FROM cloud_tag_summary WHERE kind = 'tag'
    UNION ALL BY NAME SELECT *, unnest(tag_values) AS tag_value, 'Cluster' AS provider_type FROM cluster_label_summary
)
SELECT provider_type, tag_key, tag_value, count(DISTINCT source_id) AS source_count,
    list_sort(list_distinct(list(account_id))) AS accounts, list_sort(list_distinct(list(namespace))) AS namespaces,
    list_sort(list_distinct(list(node))) AS nodes
FROM uses
GROUP BY ALL
