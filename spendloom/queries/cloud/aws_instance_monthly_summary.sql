WITH instance_lines AS (
    SELECT l.*, nullif(e.value, '') AS name,
        usage_time = max(usage_time) OVER (PARTITION BY source_id, usage_month, resource) AS is_latest
    FROM billed_lines l LEFT JOIN json_entries e ON e.json = l.tags_json AND e.key = 'Name'
    WHERE product_code = 'AmazonEC2' AND contains(product_family, 'Compute Instance') AND resource IS NOT NULL
)
SELECT source_id, usage_month, resource AS resource_id, min(usage_date) AS first_day, max(usage_date) AS last_day,
    max(account_id) AS account_id, max(region) AS region, max(operating_system) AS operating_system,
    sum(CASE WHEN line_type = 'SavingsPlanNegation' THEN 0 ELSE usage END) AS usage_amount,
    sum(CASE WHEN line_type = 'SavingsPlanCoveredUsage' THEN 0 ELSE cost END) AS unblended_cost,
    unblended_cost * max(markup) AS markup_cost, sum(amortized) AS amortized_cost,
    max(instance_type) FILTER (is_latest) AS instance_type, max(name) FILTER (is_latest) AS instance_name,
    max(try_cast(vcpu AS INTEGER)) FILTER (is_latest AND regexp_full_match(vcpu, '\d+')) AS vcpu,
    max(tags) FILTER (is_latest) AS tags
FROM instance_lines
GROUP BY source_id, usage_month, resource
