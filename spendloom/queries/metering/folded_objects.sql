-- Every JSON object as a map with lower-case keys and values; colliding keys keep the greatest value.
SELECT json, map(list(folded_key), list(folded_value)) AS entry
FROM (SELECT json, lower(key) AS folded_key, max(lower(value)) AS folded_value FROM json_entries GROUP BY ALL)
GROUP BY json
