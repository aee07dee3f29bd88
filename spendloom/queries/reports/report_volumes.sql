WITH months AS (
    SELECT source_id, usage_month, namespace, claim, max(storageclass) AS storageclass,
        max(capacity_gib) AS capacity_gib, sum(usage_gib_months) AS usage_gib_months,
        sum(request_gib_months) AS request_gib_months
    FROM labelled_volume_days WHERE claim IS NOT NULL GROUP BY ALL
)
SELECT *, greatest(request_gib_months - usage_gib_months, 0) AS request_unused,
    if(request_gib_months = 0, 0, 100 * request_unused / request_gib_months) AS request_unused_percent
FROM months
