-- Every cloud line beside each node or volume that its resource backs, and how many of these there are.
SELECT l.*, m.cloud_source_id, m.cluster_source_id, m.kind, m.target, count(*) OVER (PARTITION BY line_id) AS targets
FROM billed_lines l JOIN cloud_resource_match m ON m.provider_type = l.provider_type
    AND m.cloud_source_id = l.source_id AND m.usage_date = l.usage_date AND m.resource = l.resource
