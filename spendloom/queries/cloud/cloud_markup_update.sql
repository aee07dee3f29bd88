SELECT provider_type, source_id, usage_date, account_id, sum(cost) AS cost, sum(cost * markup) AS markup_cost,
    sum(blended * markup) AS markup_blended, sum(savingsplan * markup) AS markup_savingsplan,
    sum(amortized * markup) AS markup_amortized
FROM billed_lines
GROUP BY ALL
