-- Every account row and every update with its values cleaned. Only updates have a record_id.
WITH delivered AS (
    SELECT * FROM raw_accounts UNION ALL BY NAME SELECT * FROM raw_account_updates
), trimmed AS (
    SELECT nullif(account_id, '') AS account_id, nullif(customer_id, '') AS customer_id,
        trim(nullif(balance_raw, ''), ' ') AS balance_raw,
        trim(nullif(currency_raw, ''), ' ') AS currency_raw,
        trim(nullif(opened_date_raw, ''), ' ') AS opened_date_raw,
        trim(nullif(status_raw, ''), ' ') AS status_raw,
        changed_at, record_id
    FROM delivered
)
SELECT *,
    regexp_replace(balance_raw, '[^0-9.-]', '', 'g') AS balance_clean,
    TRY_CAST(balance_clean AS DOUBLE) AS uncapped,
    CASE WHEN uncapped < -50000 THEN -50000 WHEN uncapped > 10000000 THEN 10000000 ELSE uncapped END AS balance,
    CASE WHEN regexp_full_match(opened_date_raw, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d)?')
        THEN try_strptime(opened_date_raw, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y'])::DATE
    END AS opened_date,
    CASE WHEN lower(status_raw) IN ('a', 'active') THEN 'Active'
        WHEN lower(status_raw) IN ('c', 'closed') THEN 'Closed'
        ELSE lower(status_raw)
    END AS status,
    CASE WHEN lower(currency_raw) IN ('usd', 'us dollar', 'us dollars', 'dollar') THEN 'USD'
        ELSE coalesce(lower(currency_raw), 'UNKNOWN')
    END AS currency
FROM trimmed
