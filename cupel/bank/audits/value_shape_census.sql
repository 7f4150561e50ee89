SELECT column_name, regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count, min(value) AS example
FROM ${raw_cells}
WHERE value IS NOT NULL AND table_name <> 'raw_marketing_calls' AND column_name IN (
    'phone_raw', 'birth_date_raw', 'balance_raw', 'opened_date_raw', 'amount_raw', 'txn_timestamp_raw'
)
GROUP BY ALL
