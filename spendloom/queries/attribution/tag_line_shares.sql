-- The fraction of each tagged line without a node or volume that each matching project bears.
WITH matched AS (
    SELECT DISTINCT line_id, cluster_source_id, namespace, data_source
    FROM line_tags
    JOIN tag_candidates USING (provider_type, cloud_source_id, usage_date, match_kind, offered_key, offered_value)
    WHERE namespace IS NOT NULL AND line_id NOT IN (SELECT line_id FROM matched_lines)
)
SELECT *, 1 / count(DISTINCT cluster_source_id) OVER (PARTITION BY line_id)
    / count(*) OVER (PARTITION BY line_id, cluster_source_id) AS fraction
FROM matched
