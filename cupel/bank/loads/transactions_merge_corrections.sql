SELECT txn_id, account_id, amount, txn_timestamp, txn_type,
    CASE WHEN min(load_no) OVER same_id = 2 THEN 'inserted'
        WHEN count(DISTINCT (account_id, amount, txn_timestamp, txn_type)) OVER same_id = 2 THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM ${transaction_deliveries}
WINDOW same_id AS (PARTITION BY txn_id)
QUALIFY load_no = max(load_no) OVER same_id
