WITH required (provider_type, missing_column) AS (
    SELECT 'AWS', unnest(['lineitem_usagestartdate', 'lineitem_usageaccountid', 'lineitem_lineitemtype',
        'lineitem_productcode', 'lineitem_resourceid', 'lineitem_usageamount', 'lineitem_unblendedrate',
        'lineitem_unblendedcost', 'lineitem_blendedcost', 'lineitem_currencycode'])
    UNION ALL SELECT 'Azure', unnest(['date', 'subscriptionid', 'metercategory', 'unitofmeasure', 'quantity',
        'costinbillingcurrency', 'tags', 'resourceid', 'billingcurrencycode', 'resourcegroup'])
    UNION ALL SELECT 'GCP',
        unnest(['usage_start_time', 'invoice_month', 'billing_account_id', 'project_id', 'service_id',
        'sku_id', 'cost_type', 'cost', 'currency', 'credits', 'usage_amount_in_pricing_units'])
)
SELECT file_id, missing_column, source_id, provider_type
FROM file_headers JOIN required USING (provider_type)
WHERE NOT list_has_any(list_transform(header, lambda name: regexp_replace(lower(name), '[^a-z0-9]', '', 'g')),
    [replace(missing_column, '_', ''), CASE missing_column WHEN 'resourceid' THEN 'instancename'
        WHEN 'billingcurrencycode' THEN 'billingcurrency' WHEN 'resourcegroup' THEN 'resourcegroupname' END])
