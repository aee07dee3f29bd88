SELECT p.source_id AS cluster_source_id, l.provider_type, l.source_id AS cloud_source_id,
    count(DISTINCT if(l.provider_type = 'AWS', p.resource_id, p.node)) AS matched_ids
FROM (SELECT DISTINCT provider_type, source_id, resource FROM billed_lines) l
JOIN (SELECT DISTINCT source_id, node, resource_id FROM pod_lines) p ON CASE l.provider_type
    WHEN 'AWS' THEN contains(l.resource, p.resource_id)
    WHEN 'Azure' THEN string_split(l.resource, '/')[9] = p.node
    ELSE contains(l.resource, p.node) END
GROUP BY ALL
