-- The fraction of each disk line that each project bears.
WITH volumes AS (
    SELECT source_id AS cluster_source_id, usage_date, volume AS target, max(capacity_gib) AS size,
        CASE WHEN max(claim) IS NOT NULL THEN max(namespace) END AS owner
    FROM volume_lines GROUP BY ALL
), sized AS (
    SELECT line_id, cluster_source_id, owner, size, sum(size) OVER line AS claimed,
        coalesce(capacity_gib, claimed) AS capacity, count(DISTINCT cluster_source_id) OVER line AS clusters
    FROM matched_lines
    JOIN volumes USING (cluster_source_id, usage_date, target)
    LEFT JOIN cloud_disk_capacity USING (provider_type, cloud_source_id, usage_date, resource)
    WHERE kind = 'volume' AND direction IS NULL
    WINDOW line AS (PARTITION BY line_id)
), parts AS (
    SELECT line_id, cluster_source_id, owner, size / capacity AS part FROM sized WHERE capacity <> 0
    UNION ALL
    SELECT DISTINCT line_id, cluster_source_id, NULL, (1 - claimed / capacity) / clusters FROM sized
    WHERE capacity <> 0 AND abs(capacity - claimed) > 1e-9
)
SELECT line_id, cluster_source_id, coalesce(owner, 'Storage unattributed') AS namespace, sum(part) AS fraction
FROM parts
GROUP BY ALL
