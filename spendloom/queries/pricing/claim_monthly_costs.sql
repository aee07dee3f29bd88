WITH claims AS (
    SELECT * FROM labelled_volume_days WHERE namespace IS NOT NULL AND claim IS NOT NULL AND capacity_gib_months <> 0
), plain AS (
    SELECT *, count(*) OVER (PARTITION BY source_id, usage_date, namespace) AS sharers
    FROM (SELECT DISTINCT source_id, usage_date, usage_month, namespace, claim FROM claims)
), labelled AS (
    SELECT *, count(*) OVER (PARTITION BY source_id, usage_date, namespace, tag_key) AS sharers
    FROM (SELECT source_id, usage_date, usage_month, namespace, claim, label.key AS tag_key, max(label.value) AS value
        FROM (SELECT *, unnest(label_list) AS label FROM claims) GROUP BY ALL)
), charges AS (
    SELECT source_id, usage_date, namespace, claim, cost_type, tag_key, metric, rate / sharers AS monthly
    FROM plain JOIN effective_rates USING (source_id, usage_month) WHERE rate_kind = 'plain'
    UNION ALL
    SELECT source_id, usage_date, namespace, claim, cost_type, tag_key, metric,
        coalesce(by_value[value], default_rate) / sharers
    FROM labelled JOIN label_rates USING (source_id, usage_month, tag_key)
)
SELECT * EXCLUDE (metric, monthly), monthly / day(last_day(usage_date)) AS cost
FROM charges
WHERE metric = 'pvc_cost_per_month' AND monthly IS NOT NULL
