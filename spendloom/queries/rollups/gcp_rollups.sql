WITH members AS (
    SELECT *, unnest(['cost', 'cost_by_account', 'cost_by_project', 'cost_by_region', 'cost_by_service']
        || if(service IN ('Filestore', 'Storage', 'Cloud Storage', 'Data Transfer')
            OR (service = 'Compute Engine' AND regexp_matches(sku, '(?i) pd |snapshot')),
            ['storage', 'storage_by_account', 'storage_by_project', 'storage_by_region', 'storage_by_service'], [])
        || if(contains(sku, 'Instance Core running'), ['compute', 'compute_by_account'], [])
        || if(regexp_matches(service, 'SQL|Spanner|Bigtable|Firestore|Firebase|Memorystore|MongoDB'), ['database'], [])
        || if(regexp_matches(service, 'Network|VPC|Firewall|Route|IP|DNS|CDN|NAT|Traffic Director|Service Discovery'
            || '|Cloud Domains|Private Service Connect|Cloud Armor'), ['network'], [])) AS rollup_name
    FROM gcp_daily_summary
)
SELECT rollup_name, source_id, invoice_month, usage_date,
    if(rollup_name NOT IN ('cost', 'storage', 'compute'), account_id, NULL) AS account_id,
    if(rollup_name LIKE '%_by_project', project_id, NULL) AS project_id,
    if(rollup_name LIKE '%_by_region', region, NULL) AS region,
    if(rollup_name LIKE '%_by_service' OR rollup_name IN ('database', 'network'), service, NULL) AS service,
    if(rollup_name LIKE 'compute%', instance_type, NULL) AS instance_type,
    sum(usage_amount) AS usage_amount, sum(cost) AS cost, sum(credit_amount) AS credit_amount,
    sum(markup_cost) AS markup_cost
FROM members
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
