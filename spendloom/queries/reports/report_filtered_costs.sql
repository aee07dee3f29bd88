SELECT grouping(usage_date) = 1 AS is_total, usage_date, account_id, service,
    coalesce(sum(cost / per_dollar), 0) AS raw_cost, coalesce(sum(cost * markup / per_dollar), 0) AS markup_cost,
    raw_cost + markup_cost AS total_cost
FROM billed_lines
WHERE provider_type = 'AWS' AND usage_date BETWEEN '2024-02-14' AND '2024-03-14'
    AND account_id IN (SELECT o.account_id FROM org_units o
        WHERE created_on <= '2024-03-14' AND (deleted_on IS NULL OR deleted_on > '2024-03-14'))
    AND (service ILIKE '%ec2%' OR service ILIKE '%rds%' OR service = 'AmazonS3')
    AND region ILIKE '%th%' AND region LIKE '%1%'
    AND NOT regexp_matches(coalesce(product_family, ''), '(?i)snapshot|transfer')
GROUP BY GROUPING SETS ((usage_date, account_id, service), ())
