SELECT cloud_source_id, cluster_source_id, usage_date, namespace, match_type, account_id, service,
    sum(fraction * cost) AS cost, sum(fraction * cost * markup) AS markup_cost, max(currency) AS currency
FROM attributed_lines
WHERE provider_type = 'Azure'
GROUP BY ALL
