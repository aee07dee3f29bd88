WITH lists AS (
    SELECT source_id, generate_subscripts(price_lists, 1) AS place, unnest(price_lists, max_depth := 2)
    FROM cost_sources
), winners AS (
    SELECT * FROM lists
    JOIN (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01')) months (usage_month)
        ON usage_month BETWEEN valid_from AND valid_to
    WHERE priority IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id, usage_month ORDER BY priority, place) = 1
), entries AS (
    SELECT * FROM (SELECT source_id, usage_month, list_name, unnest(rates, max_depth := 2) FROM winners)
    WHERE metric <> '' AND cost_type <> '' AND rate IS NOT NULL
), kinds AS (
    SELECT *, 'tag' AS rate_kind FROM entries WHERE tag_key <> '' AND tag_value <> ''
    UNION ALL SELECT * REPLACE (NULL AS tag_value), 'default' FROM entries WHERE tag_key <> '' AND is_default
    UNION ALL SELECT * REPLACE (NULL AS tag_key, NULL AS tag_value), 'plain' FROM entries e
    WHERE coalesce(e.tag_key, '') = ''
)
SELECT source_id, usage_month, metric, cost_type, rate_kind, tag_key, tag_value, sum(rate) AS rate,
    nullif(list_name, '') AS list_name
FROM kinds
GROUP BY ALL
