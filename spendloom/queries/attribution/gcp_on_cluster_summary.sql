SELECT cloud_source_id, cluster_source_id, usage_date, invoice_month, namespace, match_type, project_id,
    sum(fraction * cost) AS cost, sum(fraction * credit) AS credit_amount, sum(fraction * cost * markup) AS markup_cost
FROM attributed_lines
WHERE provider_type = 'GCP'
GROUP BY ALL
