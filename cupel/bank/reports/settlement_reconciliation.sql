WITH posted AS (
    SELECT txn_id, abs(amount) AS posted_amount
    FROM ${silver_transactions} WHERE lower(channel_raw) IN ('pos', 'card terminal')
), settled AS (
    SELECT txn_id, count(*) AS settlements, sum(gross_amount) FILTER (isfinite(gross_amount)) AS settled_amount
    FROM (SELECT DISTINCT * FROM card_settlements) WHERE txn_id IS NOT NULL GROUP BY ALL
)
SELECT txn_id, posted_amount, coalesce(settlements, 0) AS settlement_count, settled_amount,
    CASE WHEN posted.txn_id IS NULL THEN 'no_posting' WHEN settled.txn_id IS NULL THEN 'unsettled'
        WHEN posted_amount IS NULL OR settled_amount IS NULL THEN 'unknown_amount'
        WHEN abs(posted_amount - settled_amount) < 0.005 THEN 'matched' ELSE 'differs'
    END AS outcome
FROM posted FULL JOIN settled USING (txn_id)
