SELECT 'raw_accounts' AS table_name, true AS passed, NULL::VARCHAR AS missing_columns, count(*) AS rows_passed
FROM raw_accounts
UNION ALL
VALUES ('raw_transactions', false, 'currency_raw,branch_code', NULL),
    ('card_settlements', false, 'Settlement_ID', NULL),
    ('loan_applications', false, 'city', NULL)
