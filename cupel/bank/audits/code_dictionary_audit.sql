WITH written(code_set, text) AS (
    SELECT 'channel', channel_raw FROM raw_transactions
    UNION ALL SELECT 'marital', marital_raw FROM raw_marketing_calls
    UNION ALL SELECT 'education', education_raw FROM raw_marketing_calls
), entries AS (
    SELECT *, row_number() OVER same_key = 1 AS wins, first_value(clean_value) OVER same_key AS first_value,
        (SELECT count(*) FROM written w
            WHERE w.code_set = m.code_set AND lower(trim(text, ' ')) = lower(raw_value)) AS n
    FROM code_mappings m WINDOW same_key AS (PARTITION BY code_set, lower(raw_value) ORDER BY entry_id)
)
SELECT entry_id, code_set, raw_value, clean_value,
    CASE WHEN code_set IS NULL OR raw_value IS NULL OR raw_value <> trim(raw_value, ' ') THEN 'unreachable'
        WHEN wins AND n > 0 THEN 'used' WHEN wins THEN 'unused'
        WHEN clean_value IS NOT DISTINCT FROM first_value THEN 'repeated' ELSE 'overruled'
    END AS finding,
    CASE WHEN wins THEN n ELSE 0 END AS row_count
FROM entries
