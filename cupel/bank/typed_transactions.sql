-- Every row of both ledger deliveries with its values cleaned.
WITH delivered AS (
    SELECT *, 1 AS load_no FROM raw_transactions
    UNION ALL
    SELECT *, 2 FROM raw_transactions_next
), trimmed AS (
    SELECT nullif(txn_id, '') AS txn_id, nullif(account_id, '') AS account_id,
        trim(nullif(txn_timestamp_raw, ''), ' ') AS txn_timestamp_raw,
        trim(nullif(amount_raw, ''), ' ') AS amount_raw,
        trim(nullif(txn_type_raw, ''), ' ') AS txn_type_raw,
        trim(nullif(channel_raw, ''), ' ') AS channel_raw,
        load_no
    FROM delivered
)
SELECT *,
    regexp_replace(amount_raw, '[^0-9.+-]', '', 'g') AS amount_clean,
    TRY_CAST(regexp_replace(amount_raw, '[^0-9.-]', '', 'g') AS DOUBLE) AS amount,
    CASE WHEN regexp_full_match(txn_timestamp_raw, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d')
        THEN try_strptime(txn_timestamp_raw, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S'])::DATE
    END AS txn_timestamp,
    CASE lower(txn_type_raw) WHEN 'cr' THEN 'credit' WHEN 'crdt' THEN 'credit' WHEN 'db' THEN 'debit'
        ELSE lower(txn_type_raw)
    END AS txn_type
FROM trimmed
