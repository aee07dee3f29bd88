WITH members AS (
    SELECT *, unnest(['cost', 'cost_by_account', 'cost_by_service', 'cost_by_region']
        || if(instance_type IS NOT NULL, ['compute', 'compute_by_account'], [])
        || if(contains(product_family, 'Storage') AND unit = 'GB-Mo', ['storage', 'storage_by_account'], [])
        || if(service IN ('AmazonVPC', 'AmazonCloudFront', 'AmazonRoute53', 'AmazonAPIGateway'), ['network'], [])
        || if(service IN ('AmazonRDS', 'AmazonDynamoDB', 'AmazonElastiCache', 'AmazonNeptune', 'AmazonRedshift',
            'AmazonDocumentDB'), ['database'], [])) AS rollup_name
    FROM aws_daily_summary
)
SELECT rollup_name, source_id, usage_date,
    if(rollup_name NOT IN ('cost', 'compute', 'storage'), account_id, NULL) AS account_id,
    if(rollup_name IN ('cost_by_service', 'network', 'database'), service, NULL) AS service,
    if(rollup_name = 'cost_by_service' OR rollup_name LIKE 'storage%', product_family, NULL) AS product_family,
    if(rollup_name = 'cost_by_region', region, NULL) AS region,
    if(rollup_name = 'cost_by_region', availability_zone, NULL) AS availability_zone,
    if(rollup_name LIKE 'compute%', instance_type, NULL) AS instance_type,
    sum(usage_amount) AS usage_amount, sum(unblended_cost) AS unblended_cost, sum(amortized_cost) AS amortized_cost,
    sum(markup_cost) AS markup_cost,
    if(rollup_name LIKE 'compute%', len(list_distinct(flatten(list(resource_ids)))), NULL) AS resource_count
FROM members
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
