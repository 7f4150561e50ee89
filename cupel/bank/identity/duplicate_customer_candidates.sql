WITH people AS (
    SELECT DISTINCT customer_id, birth_date, first_key || ' ' || last_key AS name FROM ${customer_contacts}
    WHERE customer_id <> '' AND first_key <> '' AND last_key <> '' AND birth_date <> DATE '1900-01-01'
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, min(levenshtein(a.name, b.name))::INTEGER AS distance
FROM people a JOIN people b ON a.birth_date = b.birth_date AND a.customer_id < b.customer_id
GROUP BY ALL HAVING distance <= 2
