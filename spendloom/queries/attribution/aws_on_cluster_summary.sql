SELECT cloud_source_id, cluster_source_id, usage_date, namespace, match_type, account_id,
    sum(fraction * cost) AS unblended_cost, sum(fraction * blended) AS blended_cost,
    sum(fraction * amortized) AS amortized_cost, sum(fraction * cost * markup) AS markup_cost
FROM attributed_lines
WHERE provider_type = 'AWS'
GROUP BY ALL
