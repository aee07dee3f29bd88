WITH days AS (
    SELECT provider_type, usage_date, coalesce(service, 'No-service') AS name,
        sum(cost * (1 + markup) / per_dollar) AS total
    FROM billed_lines GROUP BY ALL
), ranks AS (
    SELECT provider_type, name, count(*) OVER (PARTITION BY provider_type) AS services,
        row_number() OVER (PARTITION BY provider_type ORDER BY round(sum(total), 6) DESC, name) AS place
    FROM days GROUP BY provider_type, name
)
SELECT provider_type, usage_date, least(place, 6)::INTEGER AS rank_no,
    CASE WHEN place <= 5 THEN name WHEN services = 6 THEN 'Other' ELSE 'Others' END AS service,
    coalesce(sum(total), 0) AS total_cost
FROM ranks
JOIN (SELECT DISTINCT provider_type, usage_date FROM days) USING (provider_type)
LEFT JOIN days USING (provider_type, usage_date, name)
GROUP BY ALL
