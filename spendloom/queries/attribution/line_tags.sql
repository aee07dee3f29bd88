-- Every enabled tag of every cloud line, once as it is compared with labels and once as with names.
SELECT line_id, provider_type, source_id AS cloud_source_id, usage_date, usage_month, match_kind,
    tag.key AS tag_key, tag.value AS tag_value,
    if(match_kind = 'label', lower(tag.key), tag.key) AS offered_key,
    if(match_kind = 'label', lower(tag.value), tag.value) AS offered_value
FROM (SELECT *, unnest(tag_list) AS tag FROM billed_lines), (VALUES ('label'), ('special')) kinds (match_kind)
