WITH customers AS ${silver_customers}, accounts AS ${silver_accounts}, audited AS (
    SELECT 'customers' AS dataset, email IS NULL AS lacks_value, NULL::BOOLEAN AS is_orphan FROM customers
    UNION ALL
    SELECT 'accounts', balance IS NULL, customer_id NOT IN (SELECT customer_id FROM customers) FROM accounts
    UNION ALL
    SELECT 'transactions', amount IS NULL, account_id NOT IN (SELECT account_id FROM accounts)
    FROM ${silver_transactions}
    UNION ALL
    SELECT 'marketing_calls', age IS NULL, customer_id NOT IN (SELECT customer_id FROM customers) FROM ${silver_calls}
), figures AS (
    SELECT dataset, any_value(delivered) AS delivered, count(*) AS kept,
        count(*) FILTER (lacks_value) AS lacking, count(*) FILTER (is_orphan) AS orphans
    FROM audited JOIN (SELECT dataset, count(*) AS delivered FROM ${landed_rows} GROUP BY dataset) USING (dataset)
    GROUP BY dataset
), checks AS (
    SELECT dataset, kept, 'lost_rows' AS check_name, delivered AS checked_rows, delivered - kept AS failed_rows,
        10 AS most
    FROM figures
    UNION ALL
    SELECT dataset, kept, 'null_values', kept, lacking, 5 FROM figures
    UNION ALL
    SELECT dataset, kept, 'orphans', kept, orphans, 5 FROM figures WHERE dataset <> 'customers'
)
SELECT dataset, check_name, checked_rows, failed_rows, 100 * failed_rows <= most * checked_rows AS passed,
    CASE WHEN bool_and(passed) OVER (PARTITION BY dataset) THEN kept END AS published_rows
FROM checks
