SELECT source_id, invoice_month, usage_date, account_id, project_id, service_id, sku_id, region, instance_type,
    cost_type, tags, max(project_name) AS project_name, max(service) AS service, max(sku) AS sku,
    max(unit) AS unit, max(currency) AS currency, sum(usage) AS usage_amount, sum(cost) AS cost,
    sum(credit) AS credit_amount, sum(cost * markup) AS markup_cost
FROM billed_lines
WHERE usage_date BETWEEN invoice_start - 3 AND last_day(invoice_start) + 3
GROUP BY ALL
