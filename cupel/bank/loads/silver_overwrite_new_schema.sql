SELECT call_id, customer_id, age_raw, job_raw AS job, marital_raw, education_raw,
    TRY_CAST(regexp_replace(balance_raw, '[^0-9.-]', '', 'g') AS DOUBLE) AS balance_raw,
    TRY_CAST(regexp_extract(day_raw, '^\s*(\d{4}-\d\d?-\d\d?)([ T]|\s*$)', 1) AS DATE) AS day_raw,
    subscribed_raw, 'general' AS campaign
FROM raw_marketing_calls
