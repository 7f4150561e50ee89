SELECT DISTINCT * REPLACE (
    coalesce(merchant_name, 'Unknown') AS merchant_name,
    least(greatest(gross_amount, -50), 5000) AS gross_amount,
    least(greatest(coalesce(fx_rate, 1), 0.5), 2) AS fx_rate,
    TRY_CAST(regexp_extract(day_raw, '^\s*(\d{4}-\d\d?-\d\d?)([ T]|\s*$)', 1) AS DATE) AS day_raw
)
FROM card_settlements
WHERE account_id IS NOT NULL AND NOT isnan(gross_amount)
