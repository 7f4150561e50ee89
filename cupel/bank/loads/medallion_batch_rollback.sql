WITH withdrawn AS (
    SELECT record_id FROM raw_account_updates WHERE delivery_no = 3
), remaining AS (
    SELECT *, sha256(json_object('1', account_id)::VARCHAR) AS account_sk
    FROM ${account_updates} WHERE record_id NOT IN (SELECT * FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT earlier.account_id,
    CASE WHEN remaining.record_id IS NULL THEN 'removed'
        WHEN remaining.record_id = earlier.record_id THEN 'kept'
        ELSE 'restored'
    END AS outcome,
    remaining.* EXCLUDE (account_id)
FROM ${newest_account_updates} earlier LEFT JOIN remaining ON remaining.account_id = earlier.account_id
