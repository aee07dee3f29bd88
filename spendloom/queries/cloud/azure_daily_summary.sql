SELECT source_id, usage_date, account_id, account_name, region, service, instance_type, tags,
    sum(usage * multiplier) AS usage_amount, sum(cost) AS cost, sum(cost * markup) AS markup_cost,
    max(unit) AS unit, max(currency) AS currency, count(DISTINCT resource) AS resource_count
FROM billed_lines
WHERE provider_type = 'Azure'
GROUP BY ALL
