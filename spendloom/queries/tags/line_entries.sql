-- The enabled tags and the cost categories of every cloud line.
SELECT line_id, 'tag' AS kind, unnest(tag_list).key AS tag_key, unnest(tag_list).value AS tag_value FROM billed_lines
UNION ALL
SELECT line_id, 'cost_category', key, value FROM billed_lines JOIN json_entries ON json = costcategory
