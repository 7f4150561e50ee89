WITH trimmed AS (
    SELECT call_id, customer_id,
        trim(nullif(age_raw, ''), ' ') AS age_raw,
        coalesce(trim(nullif(job_raw, ''), ' '), 'Unknown') AS job_raw,
        coalesce(trim(nullif(marital_raw, ''), ' '), 'Unknown') AS marital_raw,
        trim(nullif(education_raw, ''), ' ') AS education_raw,
        trim(nullif(balance_raw, ''), ' ') AS balance_raw,
        TRY_CAST(regexp_extract(day_raw, '^\s*(\d{4}-\d\d?-\d\d?)([ T]|\s*$)', 1) AS DATE) AS day_raw,
        nullif(subscribed_raw, '') AS subscribed_raw
    FROM raw_marketing_calls WHERE call_id <> '' AND customer_id <> ''
)
SELECT *,
    regexp_replace(age_raw, '[^0-9]', '', 'g') AS age_clean,
    regexp_replace(balance_raw, '[^0-9.-]', '', 'g') AS balance_clean,
    TRY_CAST(age_clean AS INTEGER) AS age,
    TRY_CAST(balance_clean AS DOUBLE) AS balance
FROM trimmed
QUALIFY row_number() OVER (
    PARTITION BY call_id
    ORDER BY customer_id, age_raw, job_raw, marital_raw, education_raw, balance_raw, day_raw, subscribed_raw
) = 1
