-- The labels of each node's and namespace's latest reading of the day, and the day's number of hours.
SELECT source_id, (interval_start AT TIME ZONE 'UTC')::DATE AS usage_date, kind, entity,
    first(labels ORDER BY interval_start DESC, labels DESC NULLS LAST) AS json,
    count(DISTINCT interval_start) AS hours
FROM cluster_labels
WHERE entity <> ''
GROUP BY ALL
