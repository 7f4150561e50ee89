WITH landed AS (SELECT dataset, id, parent_id FROM ${landed_rows}), named AS (
    SELECT dataset, parent_id, count(DISTINCT id) AS child_count,
        CASE dataset WHEN 'transactions' THEN 'accounts' ELSE 'customers' END AS parent_dataset
    FROM landed WHERE dataset <> 'customers' AND id IS NOT NULL AND parent_id IS NOT NULL
    GROUP BY dataset, parent_id
)
SELECT n.dataset, n.parent_id, n.child_count, CASE WHEN count(p.id) > 0 THEN 'dropped' ELSE 'absent' END AS cause
FROM named n LEFT JOIN landed p ON p.dataset = n.parent_dataset AND p.id = n.parent_id
GROUP BY n.dataset, n.parent_id, n.child_count HAVING count(p.parent_id) = 0
