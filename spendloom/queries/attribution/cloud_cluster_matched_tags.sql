SELECT DISTINCT provider_type, cloud_source_id, cluster_source_id, usage_month, match_kind, tag_key, tag_value
FROM (SELECT DISTINCT * EXCLUDE (line_id, usage_date) FROM line_tags)
JOIN tag_candidates USING (provider_type, cloud_source_id, usage_month, match_kind, offered_key, offered_value)
