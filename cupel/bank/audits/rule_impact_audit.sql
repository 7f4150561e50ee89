WITH counts AS (
    SELECT
        count(*) FILTER (balance_clean <> balance_raw) AS balance_stripped,
        count(balance_raw) - count(balance) AS balance_unparsed,
        count(opened_date_raw) - count(opened_date) AS date_unparsed,
        count(*) FILTER (status IN ('Active', 'Closed')) AS status_mapped,
        count(*) FILTER (currency = 'USD') AS currency_mapped,
        count(*) FILTER (currency = 'UNKNOWN') AS currency_filled,
        count(*) FILTER (uncapped < balance) AS capped_low,
        count(*) FILTER (uncapped > balance) AS capped_high,
        count(*) FILTER (account_id IS NULL OR customer_id IS NULL) AS missing_id
    FROM ${typed_accounts} WHERE record_id IS NULL
)
SELECT effect, row_count FROM counts UNPIVOT (row_count FOR effect IN (COLUMNS(*)))
UNION ALL
SELECT 'trimmed', count(*) FROM raw_accounts
WHERE list_bool_or([text <> trim(text, ' ') FOR text IN [balance_raw, currency_raw, opened_date_raw, status_raw]])
