SELECT table_name, source_id, stored_month, count(*) AS row_count, stored_month < '202402' AS expired,
    count(*) FILTER (stored_month >= '202402') AS rows_left
FROM dated_rows
GROUP BY ALL
