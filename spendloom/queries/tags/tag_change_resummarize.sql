WITH march AS (
    SELECT * FROM billed_lines WHERE usage_month = '2024-03-01'
), affected AS (
    SELECT DISTINCT l.provider_type, l.source_id
    FROM march l
    JOIN json_entries e ON e.json = l.tags_json
    JOIN tag_keys k ON k.provider_type = l.provider_type AND k.tag_key = e.key
    WHERE k.changed_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
)
SELECT provider_type, source_id, usage_date, coalesce(renamed, '') AS tags, count(*) AS line_count, sum(cost) AS cost
FROM march JOIN affected USING (provider_type, source_id) LEFT JOIN renamed_tags USING (provider_type, tags)
GROUP BY 1, 2, 3, 4
