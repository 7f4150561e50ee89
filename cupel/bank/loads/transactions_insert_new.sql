SELECT txn_id, account_id, amount, txn_timestamp, txn_type, load_no FROM ${transaction_deliveries}
QUALIFY load_no = min(load_no) OVER (PARTITION BY txn_id)
