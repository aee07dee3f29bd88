-- Each distinct tag text, and what it reads after child keys are renamed to their parents.
WITH entries AS (
    SELECT provider_type, tags, unnest(tag_list) AS tag FROM billed_lines
    UNION SELECT 'Cluster', labels, unnest(label_list) FROM labelled_pod_days
), shown AS (
    SELECT e.provider_type, e.tags, coalesce(k.parent_key, tag.key) AS key,
        first(tag.value ORDER BY k.parent_key IS NOT NULL, tag.key) AS value
    FROM entries e
    LEFT JOIN tag_keys k ON k.provider_type = e.provider_type AND k.tag_key = tag.key AND k.enabled
        AND k.parent_key <> ''
    GROUP BY ALL
)
SELECT provider_type, tags, string_agg(key || '=' || value, '|' ORDER BY key) AS renamed FROM shown GROUP BY ALL
