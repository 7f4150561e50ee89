-- Every way in which the ledger writes an amount, with the amount that a bookkeeper reads in it.
WITH written AS (
    SELECT DISTINCT trim(amount_raw, ' ') AS amount_raw,
        translate(amount_raw, '０１２３４５６７８９−' || chr(160) || chr(8239), '0123456789-  ') AS text
    FROM raw_transactions
), split AS (
    SELECT amount_raw, text, unnest(regexp_extract(
        regexp_replace(text, '^(\D*\pL)\.(\d)', '\1 \2'), '^(\D*?)(\.?\d(?:.*\d)?)(\D*)$',
        ['before', 'figures', 'after']
    ))
    FROM written
)
SELECT DISTINCT amount_raw,
    CASE WHEN regexp_full_match(figures, '(\d{1,3}([, ]\d{3})+|\d*)(\.\d+)?([eE][+-]?\d\d?)?')
            THEN TRY_CAST(replace(replace(figures, ',', ''), ' ', '') AS DOUBLE)
        WHEN regexp_full_match(figures, '(\d{1,3}([. ]\d{3})+|\d+),\d\d?')
            THEN TRY_CAST(replace(regexp_replace(figures, '[. ]', '', 'g'), ',', '.') AS DOUBLE)
    END * CASE WHEN regexp_matches(before || after, '\pN') THEN NULL
        WHEN (regexp_matches(before, '\([^()]*$') AND regexp_matches(after, '^[^()]*\)'))
        OR regexp_matches(before || ' ' || after, '(^|\PL)-|-(\PL|$)')
        OR list_contains(regexp_extract_all(lower(text), '\pL+'), 'dr') THEN -1 ELSE 1
    END AS meant
FROM split
