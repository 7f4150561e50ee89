SELECT lower(job_raw) AS job, CASE WHEN age BETWEEN 18 AND 100 THEN age // 10 * 10 ELSE -1 END AS age_band,
    count(*) AS call_count, count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (answer IN ('yes', 'no')) AS answered_count,
    count(*) FILTER (answer = 'yes') / nullif(answered_count, 0) AS yes_rate
FROM (SELECT *, lower(trim(subscribed_raw, ' ')) AS answer FROM ${silver_calls})
GROUP BY job, age_band
