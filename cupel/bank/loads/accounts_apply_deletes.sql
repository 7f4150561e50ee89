WITH changes AS (
    -- The changes are cleaned like updates, so they take their place.
    WITH raw_account_updates AS (SELECT * EXCLUDE (is_deleted) FROM raw_account_changes)
    SELECT typed.account_id, typed.customer_id, balance, opened_date, status, currency, typed.changed_at, record_id,
        is_deleted IS TRUE AS deletes
    FROM ${typed_accounts} typed JOIN raw_account_changes USING (record_id)
    WHERE typed.account_id IS NOT NULL AND (is_deleted OR typed.customer_id IS NOT NULL)
), winners AS (
    SELECT * FROM (
        SELECT * FROM changes
        UNION ALL
        SELECT account_id, customer_id, balance, opened_date, status, currency, NULL, NULL, false
        FROM ${silver_accounts}
    )
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY changed_at DESC NULLS LAST, deletes DESC, record_id DESC NULLS LAST
    ) = 1
)
SELECT * EXCLUDE (deletes), sha256(json_object('1', account_id)::VARCHAR) AS account_sk FROM winners WHERE NOT deletes
