WITH rejected AS (
    SELECT * EXCLUDE (amount, txn_timestamp), regexp_replace(txn_timestamp_raw, '^[\s\v]+|[\s\v]+$', '', 'g') AS text,
        concat_ws(',',
            CASE WHEN txn_id IS NULL THEN 'missing_txn_id' END,
            CASE WHEN account_id IS NULL THEN 'missing_account_id' END,
            CASE WHEN amount IS NULL THEN 'bad_amount' END,
            CASE WHEN txn_timestamp IS NULL THEN 'bad_date' END
        ) AS first_reasons
    FROM ${typed_transactions} WHERE load_no = 1 AND first_reasons <> ''
), retried AS (
    SELECT txn_id, account_id, meant AS amount,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,3})?|T\d\d:\d\d:\d\dZ)?')
                THEN try_strptime(replace(text[:19], 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])::DATE
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                THEN try_strptime(text, ['%d/%m/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S'])::DATE
        END AS txn_timestamp,
        txn_type, first_reasons,
        nullif(concat_ws(',',
            CASE WHEN txn_id IS NULL THEN 'missing_txn_id' END,
            CASE WHEN account_id IS NULL THEN 'missing_account_id' END,
            CASE WHEN amount IS NULL THEN 'bad_amount' END,
            CASE WHEN txn_timestamp IS NULL THEN 'bad_date' END
        ), '') AS reasons
    FROM rejected LEFT JOIN ${meant_amounts} USING (amount_raw)
)
SELECT txn_id, account_id, amount, txn_timestamp, txn_type,
    CASE WHEN reasons IS NULL THEN 'accepted' ELSE 'quarantined' END AS route, reasons, first_reasons
FROM retried
