SELECT t.txn_id, t.account_id, a.customer_id,
    a.account_id IS NOT NULL AS has_account, c.customer_id IS NOT NULL AS has_customer
FROM ${silver_transactions} t
LEFT JOIN ${silver_accounts} a ON a.account_id = t.account_id
LEFT JOIN ${silver_customers} c ON c.customer_id = a.customer_id
