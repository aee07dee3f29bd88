SELECT provider_type, usage_month, instance_type, unit, count(DISTINCT resource) AS resource_count,
    sum(if(line_type = 'SavingsPlanNegation', 0, usage * coalesce(multiplier, 1))) AS usage_amount,
    sum((cost * (1 + markup) + credit) / per_dollar) AS total_cost
FROM billed_lines
WHERE instance_type IS NOT NULL
GROUP BY ALL
