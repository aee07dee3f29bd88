-- The column names of each delivered file whose header has no quoted field.
SELECT *, list_filter(string_split(regexp_extract(coalesce(content, ''), '[^\r\n]+'), ','),
    lambda name: regexp_matches(content, '[^\r\n]')) AS header
FROM report_files
