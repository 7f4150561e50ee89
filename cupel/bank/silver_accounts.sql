SELECT * EXCLUDE (changed_at, record_id, uncapped) FROM ${typed_accounts}
WHERE record_id IS NULL AND account_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY customer_id, balance_raw, currency_raw, opened_date_raw, status_raw
) = 1
