WITH trimmed AS (
    SELECT * REPLACE (trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name) FROM ${customer_contacts}
)
SELECT cluster_id, count(DISTINCT customer_id) AS id_count, min(created_on) AS first_created_on,
    first(first_name ORDER BY created_on DESC NULLS LAST, first_name) FILTER (first_name <> '') AS first_name,
    first(last_name ORDER BY created_on DESC NULLS LAST, last_name) FILTER (last_name <> '') AS last_name,
    first(email ORDER BY created_on DESC NULLS LAST, email) FILTER (email <> '') AS email,
    first(phone ORDER BY created_on DESC NULLS LAST, phone) FILTER (phone <> '') AS phone,
    first(birth_date ORDER BY created_on DESC NULLS LAST, birth_date) FILTER (birth_date::VARCHAR <> '') AS birth_date
FROM trimmed JOIN ${customer_clusters} USING (customer_id) GROUP BY cluster_id
