WITH lines AS (
    SELECT source_id, resource AS resource_id, usage_month, landed::DATE AS run_date, usage_time,
        max(usage_time) OVER (PARTITION BY source_id, resource, usage_month ORDER BY landed::DATE
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
    FROM tagged_instance_hours
    WHERE resource IS NOT NULL
)
SELECT source_id, resource_id, usage_month, run_date,
    count(*) FILTER (mark IS NULL OR usage_time > mark) AS extracted_lines,
    count(*) FILTER (usage_time <= mark) AS skipped_lines, greatest(max(mark), max(usage_time)) AS high_water_mark
FROM lines
GROUP BY ALL
