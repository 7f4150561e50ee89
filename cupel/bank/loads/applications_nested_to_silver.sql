WITH pledged AS (
    SELECT application_id, customer_id, applicant, unnest(pledges) AS pledge
    FROM loan_applications WHERE customer_id IS NOT NULL
)
SELECT application_id, customer_id,
    applicant.full_name AS applicant_full_name,
    applicant.address.city AS applicant_address_city,
    CASE WHEN lower(trim(pledge.kind, ' ')) IN ('house', 'flat') THEN 'Property'
        WHEN lower(trim(pledge.kind, ' ')) IN ('car', 'van') THEN 'Vehicle'
        ELSE coalesce(lower(trim(pledge.kind, ' ')), 'Unknown')
    END AS pledge_class,
    CASE WHEN pledge.worth < 0 THEN 0 WHEN pledge.worth > 5000000 THEN 5000000 ELSE pledge.worth END AS pledges_worth,
    unnest(CASE WHEN len(pledge.liens) > 0 THEN pledge.liens ELSE [NULL] END) AS pledges_liens,
    'USD' AS currency
FROM pledged
