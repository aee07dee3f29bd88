WITH seen (kind, source_id, item, detail, locator, usage_date) AS (
    SELECT 'volume', source_id, volume, claim, handle, usage_date FROM volume_lines
    UNION ALL SELECT 'project', source_id, namespace, NULL, NULL, usage_date FROM pod_lines
    UNION ALL SELECT 'gcp', source_id, project_id, service_id, region, usage_date FROM billed_lines
    WHERE provider_type = 'GCP'
)
SELECT kind, source_id, item, detail, locator, min(usage_date) AS first_day, max(usage_date) AS last_day
FROM seen
GROUP BY ALL
