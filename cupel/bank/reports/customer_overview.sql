WITH accounts AS ${silver_accounts}, holdings AS (
    SELECT customer_id, count(*) AS accounts, count(*) FILTER (status = 'Active') AS active,
        sum(balance) FILTER (currency = 'USD') AS usd_balance
    FROM accounts GROUP BY ALL
), postings AS (
    SELECT customer_id, count(*) AS postings, max(txn_timestamp) AS last_txn_date
    FROM ${silver_transactions} JOIN accounts USING (account_id) GROUP BY ALL
), calls AS (
    SELECT customer_id, count(*) AS calls, max(day_raw) AS last_call_date FROM ${silver_calls} GROUP BY ALL
)
SELECT customer_id, coalesce(accounts, 0) AS account_count, coalesce(active, 0) AS active_accounts, usd_balance,
    coalesce(p.postings, 0) AS txn_count, last_txn_date, coalesce(c.calls, 0) AS call_count, last_call_date
FROM ${silver_customers}
LEFT JOIN holdings USING (customer_id) LEFT JOIN postings p USING (customer_id) LEFT JOIN calls c USING (customer_id)
