SELECT usage_month, account_id, coalesce(nullif(e.value, ''), 'No-business_unit') AS category_value,
    sum(amortized * (1 + markup) / per_dollar) AS total_cost
FROM billed_lines LEFT JOIN json_entries e ON e.json = costcategory AND e.key = 'business_unit'
WHERE provider_type = 'AWS'
GROUP BY ALL
