SELECT source_id, usage_date, namespace, node, cost_type, metric, tag_key, tag_value,
    by_value[tag_value] IS NULL AS by_default, sum(measure) AS quantity,
    sum(measure * coalesce(by_value[tag_value], default_rate)) AS cost
FROM (SELECT *, unnest(label_list).key AS tag_key, unnest(label_list).value AS tag_value FROM metered_quantities)
JOIN label_rates USING (source_id, usage_month, metric, tag_key)
GROUP BY ALL
HAVING cost IS NOT NULL
