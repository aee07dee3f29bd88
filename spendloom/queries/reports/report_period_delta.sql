WITH days AS (
    SELECT provider_type, usage_date, account_id, service, sum(cost * (1 + markup) / per_dollar) AS total
    FROM billed_lines GROUP BY ALL
), march AS (
    SELECT *, (usage_date - INTERVAL 1 MONTH)::DATE AS earlier FROM days
    WHERE usage_date BETWEEN '2024-03-01' AND '2024-03-14'
), compared AS (
    SELECT m.provider_type, false AS is_total, m.usage_date, m.account_id, m.service, m.total AS total_cost,
        coalesce(p.total, 0) AS previous_cost
    FROM march m LEFT JOIN days p ON p.provider_type = m.provider_type AND p.usage_date = m.earlier
        AND p.account_id IS NOT DISTINCT FROM m.account_id AND p.service IS NOT DISTINCT FROM m.service
    UNION ALL
    SELECT m.provider_type, true, NULL, NULL, NULL, m.total, coalesce(sum(p.total), 0)
    FROM (SELECT provider_type, sum(total) AS total, list(DISTINCT earlier) AS earlier_days FROM march GROUP BY ALL) m
    LEFT JOIN days p ON p.provider_type = m.provider_type AND list_contains(m.earlier_days, p.usage_date)
    GROUP BY m.provider_type, m.total
)
SELECT *, total_cost - previous_cost AS delta_value,
    CASE WHEN round(previous_cost, 2) <> 0 THEN 100 * delta_value / previous_cost END AS delta_percent
FROM compared
