SELECT source_id, usage_date, namespace, node, cost_type, metric, sum(measure) AS quantity, sum(measure * rate) AS cost
FROM metered_quantities JOIN effective_rates USING (source_id, usage_month, metric)
WHERE rate_kind = 'plain'
GROUP BY ALL
