WITH members AS (
    SELECT *, unnest(['cost', 'cost_by_account', 'cost_by_location', 'cost_by_service']
        || if(instance_type IS NOT NULL AND unit = 'Hrs', ['compute'], [])
        || if(contains(service, 'Storage') AND unit = 'GB-Mo', ['storage'], [])
        || if(service IN ('Virtual Network', 'VPN', 'DNS', 'Traffic Manager', 'ExpressRoute', 'Load Balancer',
            'Application Gateway'), ['network'], [])
        || if(service IN ('Cosmos DB', 'Cache for Redis') OR service ILIKE '%database%', ['database'],
            [])) AS rollup_name
    FROM azure_daily_summary
)
SELECT rollup_name, source_id, usage_date, if(rollup_name <> 'cost', account_id, NULL) AS account_id,
    if(rollup_name IN ('cost_by_service', 'storage', 'network', 'database'), service, NULL) AS service,
    if(rollup_name = 'cost_by_location', region, NULL) AS region,
    if(rollup_name = 'compute', instance_type, NULL) AS instance_type,
    sum(usage_amount) AS usage_amount, sum(cost) AS cost, sum(markup_cost) AS markup_cost, max(currency) AS currency
FROM members
GROUP BY 1, 2, 3, 4, 5, 6, 7
