SELECT account_id, customer_id, balance, opened_date, status, currency, changed_at, record_id
FROM ${typed_accounts}
WHERE record_id IS NOT NULL AND account_id IS NOT NULL AND customer_id IS NOT NULL
