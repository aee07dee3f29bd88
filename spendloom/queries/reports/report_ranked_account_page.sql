WITH months AS (
    SELECT account_id, usage_month, sum(amortized * (1 + markup) / per_dollar) AS total
    FROM billed_lines WHERE provider_type = 'AWS' GROUP BY ALL
), accounts AS (
    SELECT account_id, coalesce(max(nullif(o.account_alias, '')), account_id) AS name,
        row_number() OVER (ORDER BY lower(name), account_id)::INTEGER AS rank_no
    FROM months LEFT JOIN org_units o USING (account_id) GROUP BY account_id
)
SELECT account_id, usage_month, rank_no, name AS account_alias, coalesce(total, 0) AS total_cost
FROM accounts CROSS JOIN (SELECT DISTINCT usage_month FROM months) LEFT JOIN months USING (account_id, usage_month)
WHERE rank_no BETWEEN 6 AND 15
