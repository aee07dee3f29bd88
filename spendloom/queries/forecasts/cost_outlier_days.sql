WITH days AS (
    SELECT provider_type, source_id, account_id, usage_date, sum(cost) AS cost FROM billed_lines GROUP BY ALL
), quartered AS (
    SELECT *, quantile_cont(cost, [0.25, 0.75]) OVER (PARTITION BY provider_type, source_id, account_id) AS q FROM days
)
SELECT * EXCLUDE (q), q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
    lower_fence - cost > 1e-9 OR cost - upper_fence > 1e-9 AS is_outlier
FROM quartered
