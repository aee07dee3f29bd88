WITH members AS (
    SELECT *, unnest(['cost', 'cost_by_account', 'cost_by_region', 'cost_by_service']
        || if(instance_type IS NOT NULL, ['compute'], [])
        || if(unit IN ('GB-Mo', 'gibibyte month') AND (contains(product_family, 'Storage')
            OR contains(service, 'Storage') OR service IN ('Filestore', 'Data Transfer')), ['storage'], [])
        || if(contains(service, 'Database') OR service IN ('AmazonRDS', 'AmazonDynamoDB', 'AmazonElastiCache',
            'AmazonNeptune', 'AmazonRedshift', 'AmazonDocumentDB', 'Cosmos DB', 'Cache for Redis'), ['database'], [])
        || if(service IN ('AmazonVPC', 'AmazonCloudFront', 'AmazonRoute53', 'AmazonAPIGateway', 'Virtual Network',
            'VPN',
            'DNS', 'Traffic Manager', 'ExpressRoute', 'Load Balancer', 'Application Gateway'), ['network'], []))
        AS rollup_name
    FROM all_clouds_on_cluster_summary
)
SELECT rollup_name, provider_type, cluster_source_id, usage_date,
    if(rollup_name <> 'cost', account_id, NULL) AS account_id,
    if(rollup_name = 'cost_by_region', region, NULL) AS region,
    if(rollup_name NOT IN ('cost', 'cost_by_account', 'cost_by_region'), service, NULL) AS service,
    if(rollup_name = 'compute', instance_type, NULL) AS instance_type,
    sum(cost) AS cost, sum(markup_cost) AS markup_cost
FROM members
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
