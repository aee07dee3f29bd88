-- The rates of each label key: by value, and the default for other values.
SELECT source_id, usage_month, metric, cost_type, tag_key,
    map_from_entries(list((tag_value, rate)) FILTER (rate_kind = 'tag')) AS by_value,
    max(rate) FILTER (rate_kind = 'default') AS default_rate
FROM effective_rates
WHERE rate_kind <> 'plain'
GROUP BY ALL
