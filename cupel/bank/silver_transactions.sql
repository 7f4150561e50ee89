SELECT * EXCLUDE (load_no) FROM ${transaction_deliveries} WHERE load_no = 1
