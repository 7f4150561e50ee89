WITH carried AS (
    SELECT *,
        last_value(customer_id IGNORE NULLS) OVER so_far AS known_customer,
        last_value(currency_raw IGNORE NULLS) OVER so_far AS known_currency,
        last_value(status_raw IGNORE NULLS) OVER so_far AS known_status
    FROM raw_account_updates WHERE account_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST, record_id)
)
SELECT record_id, account_id, known_customer AS customer_id,
    coalesce(known_currency, 'UNKNOWN') AS currency_raw, known_status AS status_raw,
    (list_count([known_customer, known_currency, known_status])
        - list_count([c.customer_id, c.currency_raw, c.status_raw]))::INTEGER AS filled_count
FROM carried c
