SELECT provider_type, tag_key, tag_value, tag_value ILIKE 'prod%' AS is_prefix,
    row_number() OVER (PARTITION BY provider_type, tag_key ORDER BY is_prefix DESC, lower(tag_value),
        tag_value)::INTEGER
        AS match_no
FROM tag_value_index
WHERE tag_value ILIKE '%prod%'
