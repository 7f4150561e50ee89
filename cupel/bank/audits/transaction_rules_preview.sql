WITH complete AS (
    SELECT * FROM raw_transactions WHERE txn_id <> '' AND account_id <> ''
), cells AS (
    SELECT * FROM complete UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
), silver AS ${silver_transactions}, steps(rule_order, rule, column_name, old, new, keeps_type) AS (
    SELECT 20, 'empty_to_null', name, text, nullif(text, ''), true FROM cells
    UNION ALL
    SELECT 30, 'trim_strings', name, nullif(text, ''), trim(nullif(text, ''), ' '), true
    FROM cells WHERE name LIKE '%raw'
    UNION ALL
    SELECT 50, 'regex_clean', 'amount_clean', amount_raw, amount_clean, true FROM silver
    UNION ALL
    SELECT 60, 'parse_numeric', 'amount', amount_clean, amount::VARCHAR, false FROM silver
    UNION ALL
    SELECT 70, 'parse_date', 'txn_timestamp', txn_timestamp_raw, txn_timestamp::VARCHAR, false FROM silver
    UNION ALL
    SELECT 80, 'normalize_status', 'txn_type', txn_type_raw, txn_type, true FROM silver
)
SELECT rule_order::DOUBLE AS rule_order, rule, column_name, count(*) AS row_count,
    CASE WHEN keeps_type THEN count(*) FILTER (old <> new) END AS changed_rows,
    count(old) FILTER (new IS NULL) AS nulled_rows,
    count(new) FILTER (old IS NULL) AS filled_rows
FROM steps GROUP BY rule_order, rule, column_name, keeps_type
UNION ALL
SELECT 10, 'null_handling', NULL, count(*), NULL, NULL, NULL FROM complete
UNION ALL
SELECT 40, 'duplicate_handling', NULL, count(*), NULL, NULL, NULL FROM silver
