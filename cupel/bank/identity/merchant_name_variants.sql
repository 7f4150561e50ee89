WITH spellings AS (
    SELECT merchant_name, count(DISTINCT settlement_id) AS uses,
        trim(lower(regexp_replace(regexp_replace(merchant_name, '[^\w\s\v]', '', 'g'), '[\s\v]+', ' ', 'g'))) AS name
    FROM card_settlements GROUP BY merchant_name
)
SELECT name AS merchant_key, first(merchant_name ORDER BY uses DESC, merchant_name) AS usual_name,
    count(*) AS spelling_count, sum(uses)::BIGINT AS settlement_count
FROM spellings WHERE name <> '' GROUP BY name
