SELECT *,
    trim(lower(regexp_replace(regexp_replace(first_name, '[^\w\s\v]', '', 'g'), '[\s\v]+', ' ', 'g'))) AS first_key,
    trim(lower(regexp_replace(regexp_replace(last_name, '[^\w\s\v]', '', 'g'), '[\s\v]+', ' ', 'g'))) AS last_key,
    lower(trim(email_raw, ' ')) AS email,
    regexp_replace(phone_raw, '[^0-9]', '', 'g') AS phone,
    CASE WHEN regexp_full_match(birth_date_raw, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *')
        THEN try_strptime(trim(birth_date_raw), ['%Y-%m-%d', '%d/%m/%Y', '%m/%d/%Y'])::DATE
    END AS birth_date,
    CASE WHEN regexp_full_match(created_at_raw, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d)? *')
        THEN try_strptime(
            trim(created_at_raw), ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d']
        )::DATE
    END AS created_on
FROM raw_customers
