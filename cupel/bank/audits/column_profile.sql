SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_count,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length
FROM ${raw_cells} GROUP BY ALL
