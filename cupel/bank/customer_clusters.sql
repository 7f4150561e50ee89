WITH RECURSIVE identified AS (
    SELECT * FROM ${customer_contacts} WHERE customer_id <> ''
), held AS (
    SELECT customer_id, email AS contact FROM identified WHERE contains(email, '@')
    UNION
    SELECT customer_id, phone FROM identified WHERE length(phone) >= 7
), personal AS (
    SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM personal a JOIN personal b USING (contact)
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM identified
    UNION
    SELECT customer_id, there FROM reached JOIN links ON other = here
)
SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY customer_id
