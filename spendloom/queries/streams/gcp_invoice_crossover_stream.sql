SELECT source_id, invoice_month, CASE WHEN usage_month = invoice_start THEN 'inside'
        WHEN invoice_start - usage_date BETWEEN 1 AND 3 THEN 'before'
        WHEN usage_date - last_day(invoice_start) BETWEEN 1 AND 3 THEN 'after' ELSE 'outside' END AS placement,
    count(*) AS line_count, sum(cost) AS cost, sum(credit) AS credit_amount, min(usage_date) AS first_day,
    max(usage_date) AS last_day
FROM billed_lines
WHERE provider_type = 'GCP'
GROUP BY ALL
