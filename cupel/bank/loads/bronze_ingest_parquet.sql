SELECT * REPLACE (
    TRY_CAST(regexp_extract(category_code, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS category_code,
    fee::DOUBLE AS fee,
    settled_at::DATE AS settled_at
)
FROM card_settlements
