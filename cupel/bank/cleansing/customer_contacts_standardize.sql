SELECT customer_id, first_key, last_key, email, phone, birth_date, created_on FROM ${customer_contacts}
