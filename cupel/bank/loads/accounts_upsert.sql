WITH newest AS ${newest_account_updates}, merged AS (
    SELECT * FROM newest
    UNION ALL
    SELECT account_id, customer_id, balance, opened_date, status, currency, NULL, NULL
    FROM ${silver_accounts} WHERE account_id NOT IN (SELECT account_id FROM newest)
)
SELECT *, sha256(json_object('1', account_id)::VARCHAR) AS account_sk FROM merged
