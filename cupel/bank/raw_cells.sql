-- Every value of the four raw feeds.
SELECT 'raw_customers' AS table_name, *
FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_accounts' AS table_name, *
FROM raw_accounts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_transactions' AS table_name, *
FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_marketing_calls' AS table_name, *
FROM raw_marketing_calls UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
