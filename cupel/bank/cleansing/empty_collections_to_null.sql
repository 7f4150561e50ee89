SELECT application_id,
    CASE WHEN len(tags) > 0 THEN tags END AS tags,
    CASE WHEN len(pledges) > 0 THEN pledges END AS pledges,
    CASE WHEN cardinality(attrs) > 0 THEN attrs END AS attrs
FROM loan_applications
