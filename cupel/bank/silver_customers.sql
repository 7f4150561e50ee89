WITH trimmed AS (
    SELECT customer_id,
        trim(nullif(first_name, ''), ' ') AS first_name,
        trim(nullif(last_name, ''), ' ') AS last_name,
        trim(nullif(email_raw, ''), ' ') AS email_raw,
        nullif(phone_raw, '') AS phone_raw,
        nullif(birth_date_raw, '') AS birth_date_raw,
        nullif(created_at_raw, '') AS created_at_raw
    FROM raw_customers WHERE customer_id <> ''
)
SELECT *, lower(email_raw) AS email FROM trimmed
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY first_name, last_name, email_raw, phone_raw, birth_date_raw, created_at_raw
) = 1
