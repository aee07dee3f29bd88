WITH lines (provider_type, source_id, usage_date, account_id, service, resource_id, usage, cost) AS (
    SELECT 'Azure', source_id, (usage_time AT TIME ZONE 'UTC')::DATE,
        coalesce(nullif(subscriptionid, ''), nullif(subscriptionguid, '')),
        coalesce(nullif(servicename, ''), nullif(metercategory, '')), nullif(resourceid, ''), quantity,
        costinbillingcurrency
    FROM azure_line_items
    WHERE (publishertype = 'Azure' AND contains(metersubcategory, 'Quillfern'))
        OR (publishertype = 'Marketplace' AND (contains(publishername, 'Quillfern')
            OR (publishername IN ('Microsoft', 'Azure') AND contains(metersubcategory, 'Quillfern'))))
    UNION ALL
    SELECT provider_type, source_id, usage_date, account_id, service, resource, usage, cost FROM billed_lines
    WHERE provider_type = 'GCP' AND (contains(sku, 'Quillfern') OR contains(service, 'Quillfern'))
)
SELECT * EXCLUDE (usage, cost), count(*) AS line_count, coalesce(sum(usage), 0) AS usage_amount,
    coalesce(sum(cost), 0) AS vendor_cost,
    CASE WHEN last_day(usage_date) + 15 <= '2024-03-14' THEN last_day(usage_date) + 15 END AS finalized_on
FROM lines
GROUP BY ALL
