WITH days AS (
    SELECT provider_type, usage_date, coalesce(account_id, 'No-account') AS account_id,
        coalesce(service, 'No-service') AS service, sum(cost / per_dollar) AS raw_cost,
        sum(cost * markup / per_dollar) AS markup_cost, sum(credit / per_dollar) AS credit_amount,
        raw_cost + markup_cost + credit_amount AS infra_total
    FROM billed_lines GROUP BY 1, 2, 3, 4
), chosen AS (
    SELECT *, max(infra_total) FILTER (usage_date = '2024-03-10')
        OVER (PARTITION BY provider_type, account_id, service) AS on_chosen_day
    FROM days
)
SELECT provider_type, usage_date, account_id, service,
    row_number() OVER (PARTITION BY provider_type, usage_date ORDER BY round(on_chosen_day, 6) DESC NULLS LAST,
        round(infra_total, 6) DESC, lower(service), service, account_id)::INTEGER AS rank_no,
    raw_cost, markup_cost, credit_amount, infra_total, 0.0::DOUBLE AS supplementary_total, infra_total AS cost_total
FROM chosen
