-- The daily cost in each layer of the stored tables, as a build from scratch gives it in March 2024.
WITH billed AS (
    SELECT 'AWS' AS provider_type, source_id, usage_date, tags, unblended_cost AS cost FROM aws_daily_summary
    UNION ALL SELECT 'Azure', source_id, usage_date, tags, cost FROM azure_daily_summary
    UNION ALL SELECT 'GCP', source_id, usage_date, tags, cost FROM gcp_daily_summary
), layers (layer, source_id, usage_date, item, cost) AS (
    SELECT provider_type, source_id, usage_date, coalesce(renamed, ''), cost
    FROM billed LEFT JOIN renamed_tags USING (provider_type, tags)
    UNION ALL SELECT 'attributed', cluster_source_id, usage_date, namespace, cost FROM all_clouds_on_cluster_summary
    UNION ALL SELECT 'priced', source_id, usage_date, namespace, total_cost FROM cluster_cost_model_run
    UNION ALL SELECT 'distributed', source_id, usage_date, namespace, distributed_cost FROM platform_worker_distribution
    UNION ALL SELECT 'distributed', source_id, usage_date, namespace, distributed_cost FROM gpu_cost_distribution
    UNION ALL
    SELECT 'distributed', source_id, usage_date, namespace, distributed_cost FROM unattributed_cost_distribution
)
SELECT layer, source_id, usage_date, item, sum(cost) AS cost FROM layers GROUP BY ALL
