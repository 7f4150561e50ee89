SELECT dataset, count(*) AS bronze_rows, count(*) FILTER (NOT complete) AS missing_id_rows,
    count(*) FILTER (complete) - count(DISTINCT content) FILTER (complete) AS copy_rows,
    count(DISTINCT content) FILTER (complete) - count(DISTINCT id) FILTER (complete) AS conflict_rows,
    count(DISTINCT id) FILTER (complete) AS silver_rows
FROM (SELECT *, id IS NOT NULL AND parent_id IS NOT NULL AS complete FROM ${landed_rows})
GROUP BY dataset
