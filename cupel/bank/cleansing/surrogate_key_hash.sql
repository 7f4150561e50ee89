SELECT *, sha256(json_object('1', account_id, '2', customer_id)::VARCHAR) AS holding_sk
FROM (
    SELECT 'raw_accounts' AS table_name, account_id, customer_id FROM raw_accounts
    UNION ALL
    SELECT 'raw_account_updates', account_id, customer_id FROM raw_account_updates
)
