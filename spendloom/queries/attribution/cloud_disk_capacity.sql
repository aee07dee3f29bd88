WITH disks AS (
    SELECT provider_type, cloud_source_id, usage_date, resource, CASE provider_type
        WHEN 'AWS' THEN floor(max(cost) / nullif(max(rate), 0) * 24 * day(last_day(usage_date)) + 0.5)
        WHEN 'Azure' THEN max(size)
        ELSE max(byte_seconds) / 2 ^ 30 / 3600 END AS capacity_gib
    FROM matched_lines
    LEFT JOIN (VALUES ('P1', 4), ('P4', 32), ('P6', 64), ('P10', 128), ('P15', 256), ('P20', 512), ('P30', 1024))
        tiers (tier, size) ON contains(metername, tier || ' ')
    WHERE kind = 'volume'
    GROUP BY provider_type, cloud_source_id, usage_date, resource
)
SELECT * FROM disks WHERE capacity_gib > 0
