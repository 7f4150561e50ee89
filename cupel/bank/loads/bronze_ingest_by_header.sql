WITH cells AS (
    SELECT file_name, line_id, is_header, generate_subscripts(fields, 1) AS place, unnest(fields) AS text
    FROM ${branch_lines} WHERE NOT is_blank
), known_columns AS (
    SELECT file_name, regexp_replace(lower(text), '[^\pL\pN]', '', 'g') AS name, min(place) AS place
    FROM cells
    WHERE is_header AND name IN ('slipno', 'accountid', 'tellername', 'cashdesk', 'amount', 'valuedate', 'memo')
    GROUP BY ALL
), named AS (
    SELECT file_name, line_id, place, name, nullif(text, '') AS text
    FROM cells LEFT JOIN known_columns USING (file_name, place) WHERE NOT is_header
)
SELECT file_name, line_id,
    TRY_CAST(regexp_extract(max(text) FILTER (name = 'slipno'), '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS slip_no,
    max(text) FILTER (name = 'accountid') AS account_id,
    max(text) FILTER (name = 'tellername') AS tellername,
    max(text) FILTER (name = 'cashdesk') AS cash__desk,
    TRY_CAST(max(text) FILTER (name = 'amount') AS DOUBLE) AS amount,
    TRY_CAST(
        regexp_extract(max(text) FILTER (name = 'valuedate'), '^\s*(\d{4}-\d\d?-\d\d?)([ T]|\s*$)', 1) AS DATE
    ) AS value_date,
    max(text) FILTER (name = 'memo') AS memo,
    coalesce(list(text ORDER BY place) FILTER (name IS NULL AND text IS NOT NULL), []) AS other_values
FROM named GROUP BY file_name, line_id
