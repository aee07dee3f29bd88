WITH own_charges AS (
    SELECT source_id, usage_date, namespace, node, labels, cost_type, measure * rate AS cost
    FROM metered_quantities JOIN effective_rates USING (source_id, usage_month, metric)
    WHERE rate_kind = 'plain' AND labels IS NOT NULL
    UNION ALL
    SELECT source_id, usage_date, namespace, node, labels, cost_type,
        measure * coalesce(by_value[tag_value], default_rate)
    FROM (SELECT *, unnest(label_list).key AS tag_key, unnest(label_list).value AS tag_value FROM metered_quantities)
    JOIN label_rates USING (source_id, usage_month, metric, tag_key)
    UNION ALL BY NAME SELECT * FROM labelled_fees
), own AS (
    SELECT source_id, usage_date, namespace, node, labels,
        if(cost_type = 'Infrastructure', cost, 0) AS infrastructure_cost,
        if(cost_type = 'Supplementary', cost, 0) AS supplementary_cost
    FROM own_charges WHERE cost IS NOT NULL
), rest AS (
    SELECT source_id, usage_date, namespace, node, raw_cost, markup_cost, infrastructure_cost, supplementary_cost
    FROM cluster_cost_model_run
    UNION ALL SELECT source_id, usage_date, namespace, node, 0, 0, -infrastructure_cost, -supplementary_cost FROM own
), weights AS (
    SELECT source_id, usage_date, namespace, node, labels,
        if(distribution = 'memory', memory_effective_hours, cpu_effective_hours) AS weight
    FROM cluster_pod_daily_summary LEFT JOIN cost_sources USING (source_id)
), portions AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY source_id, usage_date, namespace, node) AS portion
    FROM weights WHERE weight > 0
), parts AS (
    SELECT * FROM own
    UNION ALL BY NAME
    SELECT r.*, p.labels, p.portion
    FROM rest r
    LEFT JOIN portions p ON p.source_id = r.source_id AND p.usage_date = r.usage_date AND p.node = r.node
        AND p.namespace IS NOT DISTINCT FROM r.namespace
), labelled AS (
    SELECT source_id, usage_date, namespace, node, coalesce(labels, '') AS labels,
        coalesce(sum(raw_cost * coalesce(portion, 1)), 0) AS raw_cost,
        coalesce(sum(markup_cost * coalesce(portion, 1)), 0) AS markup_cost,
        sum(infrastructure_cost * coalesce(portion, 1)) AS infrastructure_cost,
        sum(supplementary_cost * coalesce(portion, 1)) AS supplementary_cost
    FROM parts GROUP BY 1, 2, 3, 4, 5
)
SELECT *, raw_cost + markup_cost + infrastructure_cost + supplementary_cost AS total_cost FROM labelled
