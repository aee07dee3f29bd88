SELECT table_name, source_id, date_trunc('month', line_time)::DATE AS usage_month, min(line_time) AS first_time,
    max(line_time) AS last_time, count(DISTINCT line_time::DATE) AS day_count,
    last_time::DATE - first_time::DATE + 1 - day_count AS missing_days, max(landed) AS last_landed
FROM dated_rows
WHERE table_name LIKE '%_line_items' OR table_name = 'pod_usage'
GROUP BY 1, 2, 3
