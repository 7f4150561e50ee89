WITH written(column_name, text, known) AS (
    SELECT 'status_raw', status_raw, ['a', 'active', 'c', 'closed'] FROM raw_accounts
    UNION ALL SELECT 'currency_raw', currency_raw, ['usd', 'us dollar', 'us dollars', 'dollar'] FROM raw_accounts
    UNION ALL SELECT 'txn_type_raw', txn_type_raw, ['cr', 'crdt', 'credit', 'db', 'debit'] FROM raw_transactions
), counted AS (
    SELECT column_name, lower(trim(text, ' ')) AS code, known, count(*) AS row_count
    FROM written WHERE code <> '' GROUP BY ALL
)
SELECT column_name, code, row_count, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share
FROM counted QUALIFY NOT list_contains(known, code)
