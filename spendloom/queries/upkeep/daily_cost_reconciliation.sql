WITH days AS (
    SELECT provider_type, source_id, usage_date, sum(cost) AS raw_cost,
        sum(cost) FILTER (landed < '2024-03-10') AS summary_cost
    FROM billed_lines GROUP BY ALL
)
SELECT provider_type, source_id, usage_date, if(summary_cost IS NULL, 'missing', 'differs') AS problem, raw_cost,
    summary_cost, raw_cost - summary_cost AS cost_gap
FROM days
WHERE summary_cost IS NULL OR abs(round(raw_cost - summary_cost, 6)) > 1
