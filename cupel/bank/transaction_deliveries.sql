-- The surviving row of each transaction, separately for each delivery.
SELECT * FROM ${typed_transactions}
WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY load_no, txn_id ORDER BY account_id, txn_timestamp_raw, amount_raw, txn_type_raw, channel_raw
) = 1
