SELECT i.provider_type, coalesce(nullif(k.parent_key, ''), i.tag_key) AS tag_key,
    list_sort(list(DISTINCT tag_value)) AS tag_values,
    list_sort(list_distinct(list(CASE WHEN k.parent_key <> '' THEN i.tag_key END))) AS child_keys
FROM tag_value_index i JOIN tag_keys k ON k.provider_type = i.provider_type AND k.tag_key = i.tag_key
GROUP BY 1, 2
