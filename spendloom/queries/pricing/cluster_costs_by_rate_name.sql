WITH items AS (
    SELECT * REPLACE (if(rate_type = 'gpu_idle', 'nvidia', coalesce(tag_key, '')) AS tag_key)
    FROM cluster_costs_by_rate WHERE category = 'rate'
), winners AS (
    SELECT * FROM (SELECT source_id, generate_subscripts(price_lists, 1) AS place, unnest(price_lists, max_depth := 2)
        FROM cost_sources)
    JOIN (SELECT DISTINCT source_id, usage_month FROM items) USING (source_id)
    WHERE priority IS NOT NULL AND usage_month BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (PARTITION BY source_id, usage_month ORDER BY priority, place) = 1
), entries AS (
    SELECT source_id, usage_month, list_name, metric, cost_type, coalesce(tag_key, '') AS tag_key,
        if(coalesce(tag_key, '') = '', row_number() OVER (charge ORDER BY place), 1) AS entry_no,
        if(abs(sum(rate) OVER charge) > 1e-9, rate / sum(rate) OVER charge, 1 / count(*) OVER charge) AS share
    FROM (SELECT source_id, usage_month, coalesce(list_name, '') AS list_name, generate_subscripts(rates, 1) AS place,
        unnest(rates, max_depth := 2) FROM winners) e
    WHERE rate IS NOT NULL
    WINDOW charge AS (PARTITION BY source_id, usage_month, metric, cost_type, coalesce(e.tag_key, ''))
), names AS (
    SELECT source_id, list_name, metric, cost_type, coalesce(tag_key, '') AS tag_key, entry_no,
        first(nullif(custom_name, '') ORDER BY rate_name_id DESC) AS custom_name
    FROM rate_names GROUP BY ALL
)
SELECT source_id, usage_month, namespace, coalesce(custom_name, metric) AS rate_name,
    sum(if(cost_type = 'Infrastructure', cost * share, 0)) AS infrastructure_cost,
    sum(if(cost_type = 'Supplementary', cost * share, 0)) AS supplementary_cost
FROM items
JOIN entries USING (source_id, usage_month, metric, cost_type, tag_key)
LEFT JOIN names USING (source_id, list_name, metric, cost_type, tag_key, entry_no)
GROUP BY ALL
