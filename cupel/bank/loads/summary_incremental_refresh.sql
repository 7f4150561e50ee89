WITH postings AS (
    SELECT account_id, date_trunc('month', txn_timestamp)::DATE AS month_start,
        CASE WHEN abs(amount) < 1e12 THEN round(amount::VARCHAR::DECIMAL(38, 20), 2) END AS cents,
        load_no = 1 AS was_there, load_no = max(load_no) OVER (PARTITION BY txn_id) AS is_there
    FROM ${transaction_deliveries}
), months AS (
    SELECT account_id, month_start,
        count(*) FILTER (was_there) AS old_count, sum(cents) FILTER (was_there) AS old_net,
        count(*) FILTER (is_there) AS new_count, sum(cents) FILTER (is_there) AS new_net
    FROM postings GROUP BY ALL
)
SELECT account_id, month_start, nullif(new_count, 0) AS txn_count, new_net::DECIMAL(38, 2) AS net_amount,
    CASE WHEN new_count = 0 THEN 'deleted'
        WHEN old_count = 0 THEN 'inserted'
        WHEN old_count <> new_count OR old_net IS DISTINCT FROM new_net THEN 'updated'
        ELSE 'kept'
    END AS refresh_action
FROM months
