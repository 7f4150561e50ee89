SELECT application_id, customer_id, remarks, 'basic' AS tier, 0 AS risk_band, 'unknown' AS city FROM loan_applications
