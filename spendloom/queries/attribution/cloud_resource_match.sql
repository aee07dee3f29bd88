WITH resources AS (
    SELECT provider_type, source_id AS cloud_source_id, usage_date, resource,
        string_split(resource, '/')[-1] AS segment, count(*) AS line_count
    FROM billed_lines GROUP BY ALL
), found AS (
    SELECT r.*, v.source_id AS cluster_source_id, 'volume' AS kind, v.volume AS target
    FROM resources r JOIN (SELECT DISTINCT source_id, usage_date, volume, handle FROM volume_lines) v USING (usage_date)
    WHERE if(provider_type = 'Azure', contains(segment, volume) OR lower(segment) = lower(handle),
        contains(resource, handle))
    UNION
    SELECT r.*, p.source_id, 'node', p.node
    FROM resources r JOIN (SELECT DISTINCT source_id, usage_date, node, resource_id FROM pod_lines) p USING (usage_date)
    WHERE node IS NOT NULL AND CASE provider_type WHEN 'AWS' THEN contains(resource, resource_id)
        WHEN 'GCP' THEN contains(resource, node) ELSE replace(lower(segment), '_osdisk', '') = lower(node) END
)
SELECT provider_type, cloud_source_id, usage_date, resource, cluster_source_id, kind, target, line_count
FROM found
QUALIFY kind = max(kind) OVER (PARTITION BY provider_type, cloud_source_id, usage_date, resource)
