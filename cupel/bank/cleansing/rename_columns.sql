SELECT account_id, customer_id AS owner_id, balance_raw AS balance_text, currency_raw, opened_date_raw,
    status_raw AS status_text
FROM raw_accounts
