SELECT application_id,
    trim(lower(regexp_replace(regexp_replace(remarks, '[^\w\s\v]', '', 'g'), '[\s\v]+', ' ', 'g'))) AS match_text,
    trim(regexp_replace(remarks, '[\s\v]+', ' ', 'g'), ' ') AS spaced_text,
    trim(regexp_replace(remarks, '[^\w\s\v]', '', 'g'), ' ') AS stripped_text
FROM loan_applications
