WITH updates AS (
    SELECT * FROM ${account_updates} WHERE changed_at IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY account_id, changed_at)
), dated AS (
    SELECT * FROM ${silver_transactions} WHERE txn_timestamp IS NOT NULL
)
SELECT txn_id, t.account_id, txn_timestamp AS txn_date, amount, record_id
FROM dated t
ASOF LEFT JOIN updates u ON u.account_id = t.account_id AND t.txn_timestamp::TIMESTAMP > u.changed_at
LEFT JOIN ${silver_accounts} a ON a.account_id = t.account_id
WHERE CASE WHEN record_id IS NULL THEN a.status ELSE u.status END = 'Closed'
