WITH slices AS (
    SELECT provider_type, source_id, usage_date,
        CASE WHEN max(landed) < '2024-03-01' THEN 'kept' WHEN min(landed) >= '2024-03-01' THEN 'added'
            ELSE 'replaced' END AS slice_state
    FROM billed_lines
    GROUP BY ALL
)
SELECT provider_type, source_id, usage_date, service, count(*) AS line_count, sum(cost) AS cost, slice_state,
    sum(cost) FILTER (landed < '2024-03-01') AS previous_cost
FROM billed_lines JOIN slices USING (provider_type, source_id, usage_date)
GROUP BY ALL
