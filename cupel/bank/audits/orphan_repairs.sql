WITH complete AS (
    SELECT dataset, id, parent_id FROM ${landed_rows} WHERE id IS NOT NULL AND parent_id IS NOT NULL
), bare AS (
    SELECT id, regexp_replace(regexp_replace(upper(id), '(^|\D)0+(\d)', '\1\2', 'g'), '[\s\v\p{Zs}]', '', 'g') AS form
    FROM (SELECT id FROM complete UNION SELECT parent_id FROM complete)
), named AS (
    SELECT dataset, parent_id, form, count(*) AS row_count,
        CASE dataset WHEN 'transactions' THEN 'accounts' ELSE 'customers' END AS parent_dataset
    FROM complete JOIN bare ON bare.id = parent_id WHERE dataset <> 'customers' AND form <> ''
    GROUP BY dataset, parent_id, form
), parents AS (
    SELECT DISTINCT dataset AS parent_dataset, id, form FROM complete JOIN bare USING (id)
)
SELECT dataset, parent_id, min(id) AS proposed_id, row_count
FROM named JOIN parents USING (parent_dataset, form)
GROUP BY dataset, parent_id, row_count HAVING count(*) = 1 AND min(id) <> parent_id
