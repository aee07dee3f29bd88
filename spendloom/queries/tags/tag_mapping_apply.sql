WITH amounts (provider_type, source_id, usage_date, tags, amount) AS (
    SELECT provider_type, source_id, usage_date, tags, cost FROM billed_lines
    UNION ALL SELECT 'Cluster', source_id, usage_date, labels, cpu_usage_hours FROM labelled_pod_days
)
SELECT provider_type, source_id, usage_date, coalesce(renamed, '') AS tags, sum(amount) AS amount
FROM amounts LEFT JOIN renamed_tags USING (provider_type, tags)
GROUP BY 1, 2, 3, 4
