SELECT txn_id, amount_raw, TRY_CAST(regexp_replace(amount_raw, '[^0-9.-]', '', 'g') AS DOUBLE) AS amount,
    CASE WHEN amount IS NULL THEN 'unparsed'
        WHEN contains(amount_raw, '(') OR contains(amount_raw, chr(8722)) THEN 'lost_sign'
        WHEN regexp_matches(amount_raw, '\d[eE][+-]?\d') THEN 'exponent'
        WHEN regexp_matches(amount_raw, ',\d\d?([^\d,][^,]*)?$') THEN 'decimal_comma'
        WHEN regexp_matches(amount_raw, '[A-Za-z]\.') THEN 'stray_dot'
    END AS hazard
FROM raw_transactions WHERE amount_raw <> '' AND hazard IS NOT NULL
