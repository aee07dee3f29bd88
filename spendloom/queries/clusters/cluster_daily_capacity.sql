WITH hours AS (
    SELECT source_id, usage_date, node, moment, max(COLUMNS('^(cpu_cores|memory_gib|.*_capacity)$'))
    FROM pod_lines WHERE node IS NOT NULL GROUP BY ALL
), nodes AS (
    SELECT source_id, usage_date, node, max(cpu_cores) AS cpu_cores, max(memory_gib) AS memory_gib,
        sum(cpu_capacity) AS cpu_capacity_hours, sum(memory_capacity) AS memory_capacity_hours
    FROM hours GROUP BY ALL
)
SELECT *, sum(cpu_capacity_hours) OVER cluster_day AS cluster_cpu_capacity_hours,
    sum(memory_capacity_hours) OVER cluster_day AS cluster_memory_capacity_hours
FROM nodes
WINDOW cluster_day AS (PARTITION BY source_id, usage_date)
