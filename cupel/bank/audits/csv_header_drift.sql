WITH headers AS (
    SELECT file_name, ['slip_no', 'account_id', 'tellername', 'cash__desk', 'amount', 'value_date', 'memo'] AS wanted,
        [trim(regexp_replace(lower(field), '[^\pL\pN_]+', '_', 'g'), '_') FOR field IN fields] AS names
    FROM ${branch_lines} WHERE is_header
), compared AS (
    SELECT *, list_filter(wanted, lambda name: NOT list_contains(names, name)) AS missing,
        list_filter(names, lambda name: NOT list_contains(wanted, name)) AS extra
    FROM headers
)
SELECT file_name, names = wanted AS conforms,
    CASE WHEN len(missing) > 0 THEN array_to_string(missing, ',') END AS missing_columns,
    CASE WHEN len(extra) > 0 THEN array_to_string(extra, ',') END AS extra_columns,
    len(list_filter(wanted, lambda name, i: list_position(names, name) <> i))::INTEGER AS misplaced_count
FROM compared
