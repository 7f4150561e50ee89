WITH written(code_set, row_id, text) AS (
    SELECT 'channel', txn_id, channel_raw FROM raw_transactions
    UNION ALL SELECT 'marital', call_id, marital_raw FROM raw_marketing_calls
    UNION ALL SELECT 'education', call_id, education_raw FROM raw_marketing_calls
), entries AS (
    SELECT * FROM code_mappings QUALIFY entry_id = min(entry_id) OVER (PARTITION BY code_set, lower(raw_value))
)
SELECT w.code_set, row_id,
    CASE WHEN entry_id IS NULL THEN lower(trim(text, ' ')) ELSE clean_value END AS clean_value,
    entry_id IS NOT NULL AS is_mapped
FROM written w LEFT JOIN entries e ON e.code_set = w.code_set AND lower(raw_value) = lower(trim(text, ' '))
