WITH shaped AS (
    SELECT trim(txn_timestamp_raw, ' ') AS text,
        regexp_extract(text, '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d$') AS strict
    FROM raw_transactions
), readings AS (
    SELECT text, try_strptime(strict, '%Y-%m-%d %H:%M:%S')::DATE AS iso,
        try_strptime(strict, '%d/%m/%Y %H:%M:%S')::DATE AS day_first,
        try_strptime(strict, '%m/%d/%Y %H:%M:%S')::DATE AS month_first
    FROM shaped
)
SELECT CASE WHEN iso IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy HH:mm:ss'
        WHEN month_first IS NOT NULL THEN 'MM/dd/yyyy HH:mm:ss' WHEN text <> '' THEN 'unparsed' ELSE 'missing'
    END AS date_format,
    count(*) AS row_count, count(*) FILTER (day_first <> month_first) AS ambiguous_count,
    min(coalesce(iso, day_first, month_first)) AS first_date, max(coalesce(iso, day_first, month_first)) AS last_date
FROM readings GROUP BY ALL
