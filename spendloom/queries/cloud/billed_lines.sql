-- Every cloud line with a line_id, in one shape, beside its source's markup and exchange rate.
WITH lines AS (
    SELECT 'AWS' AS provider_type, source_id, lineitem_usagestartdate AS moment, landed_at,
        nullif(lineitem_usageaccountid, '') AS account_id,
        coalesce(CASE WHEN bill_billingentity = 'AWS Marketplace' THEN nullif(product_productname, '') END,
            nullif(lineitem_productcode, '')) AS service,
        nullif(product_region, '') AS region, nullif(lineitem_resourceid, '') AS resource,
        nullif(product_instancetype, '') AS instance_type, nullif(pricing_unit, '') AS unit,
        nullif(lineitem_currencycode, '') AS currency, resourcetags AS tags_json, costcategory,
        CASE WHEN lineitem_usagetype LIKE '%-In-Bytes' THEN 'IN'
            WHEN lineitem_usagetype LIKE '%-Out-Bytes' THEN 'OUT' END AS direction,
        coalesce(lineitem_usageamount, 0) AS usage, coalesce(lineitem_unblendedcost, 0) AS cost, 0 AS credit,
        nullif(lineitem_productcode, '') AS product_code, nullif(product_productfamily, '') AS product_family,
        nullif(lineitem_availabilityzone, '') AS availability_zone, nullif(lineitem_lineitemtype, '') AS line_type,
        nullif(lineitem_usagetype, '') AS usage_type, nullif(product_operatingsystem, '') AS operating_system,
        nullif(product_vcpu, '') AS vcpu, lineitem_usageenddate AT TIME ZONE 'UTC' AS end_time,
        coalesce(lineitem_unblendedrate, 0) AS rate, coalesce(lineitem_blendedcost, 0) AS blended,
        coalesce(savingsplan_savingsplaneffectivecost, 0) AS savingsplan,
        CASE WHEN line_type IN ('SavingsPlanCoveredUsage', 'SavingsPlanNegation', 'SavingsPlanUpfrontFee',
            'SavingsPlanRecurringFee') THEN savingsplan ELSE cost END AS amortized
    FROM aws_line_items
    UNION ALL BY NAME
    SELECT 'Azure' AS provider_type, source_id, usage_time AS moment, landed_at,
        coalesce(nullif(subscriptionid, ''), nullif(subscriptionguid, '')) AS account_id,
        coalesce(nullif(subscriptionname, ''), account_id) AS account_name,
        coalesce(nullif(servicename, ''), nullif(metercategory, '')) AS service,
        nullif(resourcelocation, '') AS region, nullif(resourceid, '') AS resource,
        nullif(machine.value, '') AS instance_type, string_split(unitofmeasure, ' ') AS words,
        CASE WHEN words[2] IN ('Hour', 'Hours') THEN 'Hrs' WHEN words[2] = 'GB/Month' THEN 'GB-Mo'
            WHEN len(words) = 2 AND words[2] <> '' THEN words[2] ELSE nullif(unitofmeasure, '') END AS unit,
        CASE WHEN unitofmeasure = '100 Hours' AND metercategory = 'Virtual Machines' THEN 1
            WHEN regexp_full_match(words[1], '\d+(\.\d+)?') AND words[2] <> '' THEN words[1]::DOUBLE
            ELSE 1 END AS multiplier,
        coalesce(nullif(billingcurrencycode, ''), nullif(billingcurrency, '')) AS currency, tags AS tags_json,
        CASE traffic.value WHEN 'DataTrIn' THEN 'IN' WHEN 'DataTrOut' THEN 'OUT' END AS direction,
        coalesce(quantity, 0) AS usage, coalesce(costinbillingcurrency, 0) AS cost, 0 AS credit,
        metercategory, metername, resourcegroup, additionalinfo
    FROM azure_line_items
    LEFT JOIN json_entries machine ON machine.json = additionalinfo AND machine.key = 'ServiceType'
    LEFT JOIN json_entries traffic ON traffic.json = additionalinfo AND traffic.key = 'DataTransferDirection'
    UNION ALL BY NAME
    SELECT 'GCP' AS provider_type, source_id, usage_start_time AS moment, landed_at,
        nullif(billing_account_id, '') AS account_id, nullif(service_description, '') AS service,
        nullif(location_region, '') AS region, nullif(resource_name, '') AS resource,
        nullif(machine.value, '') AS instance_type, nullif(usage_pricing_unit, '') AS unit,
        nullif(currency, '') AS currency, labels AS tags_json,
        CASE WHEN contains(sku_description, 'Data Transfer In') THEN 'IN'
            WHEN contains(sku_description, 'Data Transfer Out') THEN 'OUT' END AS direction,
        coalesce(usage_amount_in_pricing_units, 0) AS usage, coalesce(cost, 0) AS cost,
        coalesce(try_cast(granted.value AS DOUBLE), 0) AS credit, coalesce(usage_amount, 0) AS byte_seconds,
        nullif(invoice_month, '') AS invoice_month, nullif(project_id, '') AS project_id,
        nullif(project_name, '') AS project_name, nullif(service_id, '') AS service_id,
        nullif(sku_id, '') AS sku_id, nullif(sku_description, '') AS sku, nullif(cost_type, '') AS cost_type,
        CASE WHEN length(invoice_month) = 6 THEN try_strptime(invoice_month, '%Y%m')::DATE END AS invoice_start
    FROM gcp_line_items
    LEFT JOIN json_entries machine ON machine.json = system_labels AND machine.key = 'machine_spec'
    LEFT JOIN json_entries granted ON granted.json = credits AND granted.key = 'amount'
)
SELECT row_number() OVER () AS line_id, l.* EXCLUDE (moment, landed_at, words),
    moment AT TIME ZONE 'UTC' AS usage_time, landed_at AT TIME ZONE 'UTC' AS landed,
    usage_time::DATE AS usage_date, date_trunc('month', usage_date)::DATE AS usage_month,
    coalesce(t.tag_list, []) AS tag_list, coalesce(t.tags, '') AS tags,
    coalesce(s.markup_percent, 0) / 100 AS markup,
    CASE WHEN s.exchange_rate > 0 THEN s.exchange_rate ELSE 1 END AS per_dollar
FROM lines l
LEFT JOIN enabled_tags t ON t.provider_type = l.provider_type AND t.json = l.tags_json
LEFT JOIN cost_sources s ON s.source_id = l.source_id
