WITH files AS (
    SELECT source_id, report_type, report_day, manifest_id AS own, coalesce(report_hours, 0) AS hours,
        first_value(manifest_id) OVER (PARTITION BY source_id, report_type, report_day
            ORDER BY coalesce(report_hours, 0) DESC, manifest_created_at, manifest_id) AS winner
    FROM report_files JOIN cluster_file_classification USING (file_id, source_id)
    WHERE report_type <> 'unknown' AND report_day IS NOT NULL
)
SELECT source_id, report_type, report_day, winner AS manifest_id, max(hours) AS report_hours,
    count(*) FILTER (own = winner) AS kept_files, count(*) FILTER (own <> winner) AS dropped_files
FROM files
GROUP BY ALL
