SELECT application_id, customer_id, submitted_at,
    applicant.full_name AS applicant_full_name, applicant.income AS applicant_income,
    applicant.address.city AS applicant_address_city, applicant.address.postcode AS applicant_address_postcode
FROM loan_applications
