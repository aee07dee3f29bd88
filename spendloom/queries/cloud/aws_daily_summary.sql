SELECT source_id, usage_date, account_id, service, product_family, region, availability_zone, instance_type,
    unit, tags,
    sum(CASE WHEN line_type = 'SavingsPlanNegation' THEN 0 ELSE usage END) AS usage_amount,
    sum(cost) AS unblended_cost, sum(blended) AS blended_cost, sum(savingsplan) AS savingsplan_cost,
    sum(amortized) AS amortized_cost, sum(cost * markup) AS markup_cost, max(currency) AS currency,
    list_sort(list_distinct(list(resource))) AS resource_ids, org_unit_id, account_alias
FROM billed_lines LEFT JOIN account_day_units USING (source_id, account_id, usage_date)
WHERE provider_type = 'AWS'
GROUP BY ALL
