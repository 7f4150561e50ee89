SELECT date_trunc('month', txn_timestamp)::DATE AS month_start, lower(channel_raw) AS channel, txn_type,
    count(*) AS txn_count, count(DISTINCT account_id) AS account_count, sum(abs(amount)) AS volume
FROM ${silver_transactions} GROUP BY ALL
