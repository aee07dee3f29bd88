-- For each JSON text and provider type, its enabled entries as a sorted list and as text.
SELECT k.provider_type, e.json,
    list({'key': e.key, 'value': e.value} ORDER BY e.key) AS tag_list,
    string_agg(e.key || '=' || e.value, '|' ORDER BY e.key) AS tags
FROM json_entries e JOIN tag_keys k ON k.tag_key = e.key AND k.enabled
GROUP BY ALL
