-- Every row of the four raw feeds as a list of values, empty text being null. A customer is its own parent.
SELECT 'customers' AS dataset, customer_id AS id, customer_id AS parent_id, list_value(*COLUMNS(*)) AS content
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_customers)
UNION ALL
SELECT 'accounts' AS dataset, account_id AS id, customer_id AS parent_id, list_value(*COLUMNS(*)) AS content
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_accounts)
UNION ALL
SELECT 'transactions' AS dataset, txn_id AS id, account_id AS parent_id, list_value(*COLUMNS(*)) AS content
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_transactions)
UNION ALL
SELECT 'marketing_calls' AS dataset, call_id AS id, customer_id AS parent_id, list_value(*COLUMNS(*)) AS content
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_marketing_calls)
