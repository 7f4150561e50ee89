WITH codes AS (
    SELECT delivery_no, 'status_raw' AS column_name, lower(trim(status_raw, ' ')) AS code FROM raw_account_updates
    UNION ALL
    SELECT delivery_no, 'currency_raw', lower(trim(currency_raw, ' ')) FROM raw_account_updates
), shares AS (
    SELECT delivery_no, column_name, code, count(*) AS n,
        n / sum(n) OVER (PARTITION BY column_name, delivery_no) AS share,
        dense_rank() OVER (ORDER BY delivery_no) AS place
    FROM codes GROUP BY delivery_no, column_name, code
)
SELECT a.delivery_no, a.column_name, sum(a.n)::BIGINT AS row_count,
    coalesce(sum(a.share) FILTER (a.code IS NULL), 0) AS null_share,
    CASE WHEN a.place > 1 THEN count(*) FILTER (b.n IS NULL) END AS new_codes,
    CASE WHEN a.place > 1 THEN sum(greatest(a.share - coalesce(b.share, 0), 0)) END AS distance
FROM shares a
LEFT JOIN shares b ON b.place = a.place - 1 AND b.column_name = a.column_name AND b.code IS NOT DISTINCT FROM a.code
GROUP BY a.delivery_no, a.column_name, a.place
