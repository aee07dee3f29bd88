WITH items (provider_type, source_id, resource_type, item) AS (
    SELECT provider_type, source_id, unnest(['account', 'region', 'service', 'project']),
        unnest([account_id, region, service, project_id])
    FROM billed_lines
    UNION SELECT 'Cluster', source_id, unnest(['project', 'node']), unnest([namespace, node]) FROM pod_usage
    UNION SELECT 'Cluster', source_id, 'virtual_machine', vm_name FROM vm_usage
)
SELECT provider_type, resource_type, item, count(*) AS source_count FROM items WHERE item <> '' GROUP BY ALL
