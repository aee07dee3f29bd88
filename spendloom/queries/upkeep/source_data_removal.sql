WITH stored AS (
    SELECT table_name, source_id FROM dated_rows
    UNION ALL SELECT 'report_files', source_id FROM report_files
    UNION ALL SELECT 'org_units', source_id FROM org_units
)
SELECT table_name, source_id, count(*) AS rows_before, coalesce(pending_delete, false) AS removed,
    count(*) FILTER (pending_delete IS NOT TRUE) AS rows_left
FROM stored LEFT JOIN cost_sources USING (source_id)
GROUP BY ALL
