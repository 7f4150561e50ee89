WITH booked AS (
    SELECT account_id, txn_timestamp AS txn_date, TRY_CAST(amount::VARCHAR AS DECIMAL(38, 2)) AS cents
    FROM ${silver_transactions} WHERE txn_timestamp IS NOT NULL AND abs(amount) < 1e12
)
SELECT account_id, txn_date, count(*) AS txn_count,
    sum(greatest(cents, 0)) AS money_in, sum(greatest(-cents, 0)) AS money_out,
    sum(sum(cents)) OVER (PARTITION BY account_id ORDER BY txn_date) AS running_net
FROM booked GROUP BY account_id, txn_date
