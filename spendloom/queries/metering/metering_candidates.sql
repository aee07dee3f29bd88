WITH lines AS (
    SELECT l.*, first_value(source_id) OVER (account ORDER BY landed, source_id) AS owner,
        count(DISTINCT source_id) OVER account - 1 AS other_sources
    FROM billed_lines l
    JOIN folded_objects tag ON tag.json = l.tags_json
    LEFT JOIN folded_objects detail ON detail.json = l.additionalinfo
    WHERE tag.entry['com_vendor_os'] IS NOT NULL AND resource IS NOT NULL
        AND (product_code = 'AmazonEC2' OR (metercategory = 'Virtual Machines' AND detail.entry['vcpus'] IS NOT NULL))
    WINDOW account AS (PARTITION BY provider_type, account_id)
)
SELECT provider_type, account_id, resource AS resource_id, usage_month, source_id, count(*) AS line_count,
    max(usage_time) AS last_usage, other_sources
FROM lines
WHERE source_id = owner
GROUP BY ALL
