SELECT * FROM raw_account_updates
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC NULLS LAST, record_id DESC) = 1
