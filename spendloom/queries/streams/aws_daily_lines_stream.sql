SELECT source_id, usage_date, account_id, resource AS resource_id, product_code, line_type, usage_type,
    count(*) AS line_count, sum(usage) AS usage_amount, sum(cost) AS unblended_cost, sum(blended) AS blended_cost,
    sum(savingsplan) AS savingsplan_cost, max(rate) AS unblended_rate, max(currency) AS currency
FROM billed_lines
WHERE provider_type = 'AWS'
GROUP BY ALL
