WITH counted AS (
    SELECT *, [customer_id, status, currency] AS state FROM ${account_updates} WHERE changed_at IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY account_id, changed_at)
), starts AS (
    SELECT * FROM counted QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
)
SELECT account_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to,
    customer_id, status, currency, valid_to IS NULL AS is_current
FROM starts
