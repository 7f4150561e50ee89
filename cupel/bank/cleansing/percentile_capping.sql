WITH once AS (
    SELECT DISTINCT settlement_id, category_code, gross_amount FROM card_settlements
), sorted AS (
    SELECT category_code, list(gross_amount ORDER BY gross_amount) AS amounts
    FROM once WHERE isfinite(gross_amount) GROUP BY category_code
), bounds AS (
    SELECT category_code, amounts[(len(amounts) + 99) // 100] AS lower_bound,
        amounts[(99 * len(amounts) + 99) // 100] AS upper_bound
    FROM sorted
)
SELECT settlement_id, once.category_code, lower_bound, upper_bound,
    CASE WHEN gross_amount < lower_bound THEN lower_bound WHEN gross_amount > upper_bound THEN upper_bound
        ELSE gross_amount
    END AS capped_amount
FROM once LEFT JOIN bounds ON bounds.category_code IS NOT DISTINCT FROM once.category_code
