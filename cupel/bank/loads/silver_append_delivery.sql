SELECT txn_id, load_no FROM ${transaction_deliveries}
