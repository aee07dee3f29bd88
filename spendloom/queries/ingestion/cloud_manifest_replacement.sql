WITH files AS (
    SELECT source_id, billing_month, manifest_id AS own, first_value(manifest_id)
        OVER (PARTITION BY source_id, billing_month ORDER BY manifest_created_at DESC, manifest_id DESC) AS winner
    FROM report_files WHERE provider_type IN ('AWS', 'Azure', 'GCP')
)
SELECT source_id, billing_month, winner AS manifest_id, count(*) FILTER (own = winner) AS kept_files,
    count(*) FILTER (own <> winner) AS dropped_files, count(DISTINCT own) FILTER (own <> winner) AS dropped_manifests
FROM files
GROUP BY ALL
