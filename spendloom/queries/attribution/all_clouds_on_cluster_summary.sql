SELECT provider_type, cloud_source_id, cluster_source_id, usage_date, namespace, account_id, service, region,
    instance_type, product_family, unit, sum(fraction * cost) AS cost, sum(fraction * cost * markup) AS markup_cost
FROM attributed_lines
GROUP BY ALL
