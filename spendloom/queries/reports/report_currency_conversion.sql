WITH currencies AS (
    SELECT currency AS code, max(exchange_rate) AS rate FROM cost_sources
    WHERE currency <> '' AND exchange_rate > 0 GROUP BY ALL
), months AS (
    SELECT provider_type, usage_month, currency AS billing_currency, sum(cost * (1 + markup)) AS billed_cost
    FROM billed_lines GROUP BY ALL
)
SELECT provider_type, usage_month, billing_currency, shown.code AS display_currency,
    coalesce(shown.rate / billed.rate, 1) AS factor, billed_cost, billed_cost * factor AS total_cost
FROM months CROSS JOIN currencies shown LEFT JOIN currencies billed ON billed.code = billing_currency
