WITH compared AS (
    SELECT n.account_id, o.account_id IS NULL AS is_new, o.balance AS old_balance, n.balance AS new_balance,
        concat_ws(',',
            CASE WHEN n.balance IS DISTINCT FROM o.balance THEN 'balance' END,
            CASE WHEN n.currency IS DISTINCT FROM o.currency THEN 'currency' END,
            CASE WHEN n.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END,
            CASE WHEN n.opened_date IS DISTINCT FROM o.opened_date THEN 'opened_date' END,
            CASE WHEN n.status IS DISTINCT FROM o.status THEN 'status' END
        ) AS differing
    FROM ${newest_account_updates} n LEFT JOIN ${silver_accounts} o ON o.account_id = n.account_id
)
SELECT account_id, CASE WHEN is_new THEN 'inserted' ELSE 'updated' END AS change_kind,
    CASE WHEN NOT is_new THEN differing END AS changed_columns, old_balance, new_balance
FROM compared WHERE is_new OR differing <> ''
