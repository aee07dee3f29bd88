-- Each user project's effective hours per day, in the resource that its cluster shares cost by.
SELECT source_id, usage_date, namespace,
    sum(if(distribution = 'memory', memory_effective_hours, cpu_effective_hours)) AS weight
FROM cluster_pod_daily_summary LEFT JOIN cost_sources USING (source_id)
WHERE category IS NULL AND namespace IS NOT NULL
GROUP BY ALL
