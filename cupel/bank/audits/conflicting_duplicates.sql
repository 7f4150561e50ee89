WITH headers(dataset, names) AS (
    VALUES
        ('customers', ['', 'first_name', 'last_name', 'email_raw', 'phone_raw', 'birth_date_raw', 'created_at_raw']),
        ('accounts', ['', 'customer_id', 'balance_raw', 'currency_raw', 'opened_date_raw', 'status_raw']),
        ('transactions', ['', 'account_id', 'txn_timestamp_raw', 'amount_raw', 'txn_type_raw', 'channel_raw']),
        ('marketing_calls', [
            '', 'customer_id', 'age_raw', 'job_raw', 'marital_raw', 'education_raw', 'balance_raw', 'day_raw',
            'subscribed_raw'
        ])
), conflicts AS (
    SELECT dataset, id, count(*) AS row_count, list(DISTINCT content) AS versions
    FROM ${landed_rows} WHERE id IS NOT NULL GROUP BY ALL HAVING len(versions) > 1
)
SELECT dataset, id AS id_value, row_count, len(versions) AS version_count,
    array_to_string(
        list_filter(names, lambda name, i: len(list_distinct(list_transform(versions, lambda v: [v[i]]))) > 1), ','
    ) AS differing_columns
FROM conflicts JOIN headers USING (dataset)
