WITH screened AS (
    SELECT *, concat_ws(',',
        CASE WHEN txn_id IS NULL THEN 'missing_txn_id' END,
        CASE WHEN account_id IS NULL THEN 'missing_account_id' END,
        CASE WHEN amount IS NULL THEN 'bad_amount' END,
        CASE WHEN txn_timestamp IS NULL THEN 'bad_date' END
    ) AS faults
    FROM ${typed_transactions} WHERE load_no = 1
)
SELECT txn_id, account_id, amount, txn_timestamp, txn_type,
    CASE WHEN faults = '' THEN 'accepted' ELSE 'quarantined' END AS route, nullif(faults, '') AS reasons
FROM screened
