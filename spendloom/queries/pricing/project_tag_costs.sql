WITH labelled AS (
    SELECT source_id, usage_date, date_trunc('month', usage_date)::DATE AS usage_month, entity AS namespace,
        key AS tag_key, value AS tag_value
    FROM day_labels JOIN json_entries USING (json)
    WHERE kind = 'namespace' AND NOT regexp_matches(entity, '^(platform$|platform-|kube-)')
)
SELECT source_id, usage_date, namespace, node, cost_type, tag_key, tag_value,
    coalesce(by_value[tag_value], default_rate) / day(last_day(usage_date))
        / count(*) OVER (PARTITION BY source_id, usage_date, namespace, cost_type, tag_key) AS cost
FROM labelled
JOIN label_rates USING (source_id, usage_month, tag_key)
LEFT JOIN (SELECT DISTINCT source_id, usage_date, namespace, node FROM pod_lines WHERE node IS NOT NULL)
    USING (source_id, usage_date, namespace)
WHERE metric = 'project_per_month' AND coalesce(by_value[tag_value], default_rate) IS NOT NULL
