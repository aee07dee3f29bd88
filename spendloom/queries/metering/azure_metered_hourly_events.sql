WITH days AS (
    SELECT source_id, usage_date, concat(account_id, ':', resourcegroup, ':',
            coalesce(detail.entry['vmname'], string_split(resource, '/')[-1])) AS instance_key,
        sum(ceil(usage))::BIGINT AS hours,
        max(try_cast(detail.entry['vcpus'] AS INTEGER)) FILTER (regexp_full_match(detail.entry['vcpus'], '\d+')) AS vcpu
    FROM billed_lines
    JOIN folded_objects tag ON tag.json = tags_json
    JOIN folded_objects detail ON detail.json = additionalinfo
    WHERE metercategory = 'Virtual Machines' AND usage > 0 AND resource IS NOT NULL
        AND tag.entry['com_vendor_os'] IS NOT NULL AND detail.entry['vcpus'] IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, instance_key, usage_date, hour_no, usage_date + to_hours(hour_no) AS event_start,
    usage_date + to_hours(hour_no + 1) AS event_end, vcpu
FROM (SELECT *, unnest(range(hours))::INTEGER AS hour_no FROM days)
