SELECT provider_type, cluster_source_id, usage_month, namespace,
    coalesce(nullif(tag_value, ''), 'No-environment') AS tag_value,
    sum(fraction * (cost * (1 + markup) + credit) / per_dollar) AS total_cost
FROM attributed_lines
LEFT JOIN (SELECT line_id, tag_value FROM line_tags WHERE tag_key = 'environment' AND match_kind = 'label') environments
    USING (line_id)
GROUP BY 1, 2, 3, 4, 5
