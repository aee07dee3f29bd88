SELECT provider_type, usage_month, coalesce(nullif(tag['environment'], ''), 'No-environment') AS environment,
    sum(cost * (1 + markup) / per_dollar) AS total_cost, count(DISTINCT tag['app']) AS app_count
FROM (SELECT *, map_from_entries(tag_list) AS tag FROM billed_lines)
WHERE tag['app'] IS NOT NULL AND NOT regexp_matches(coalesce(tag['owner_team'], ''), '(?i)retail|search')
GROUP BY ALL
