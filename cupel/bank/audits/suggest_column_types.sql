SELECT table_name, column_name,
    count(*) FILTER (text <> '') AS value_count,
    count(*) FILTER (regexp_full_match(text, '-?(0|[1-9]\d{0,17})')) AS integer_count,
    count(*) FILTER (regexp_full_match(text, '-?(0|[1-9]\d{0,17})(\.\d+)?')) AS number_count,
    count(TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE)) AS date_count,
    CASE WHEN integer_count > value_count / 2 THEN 'bigint' WHEN number_count > value_count / 2 THEN 'double'
        WHEN date_count > value_count / 2 THEN 'date' ELSE 'string'
    END AS suggested_type
FROM (SELECT *, trim(value, ' ') AS text FROM ${raw_cells})
GROUP BY table_name, column_name
