-- DuckDB takes the first of a repeated key, so this holds for documents without repeats.
WITH documents AS (
    SELECT application_id,
        CASE WHEN json_valid(device_json) AND regexp_matches(device_json, '^\s*\{') THEN device_json END AS document
    FROM loan_applications
)
SELECT application_id, document IS NOT NULL AS is_valid,
    document ->> '$.os' AS device_os,
    coalesce(document ->> '$.locale', 'und') AS device_locale,
    TRY_CAST(regexp_extract(json_extract(document, '$.screen.width'), '^-?\d+$') AS INTEGER) AS device_screen_width,
    TRY_CAST(regexp_extract(json_extract(document, '$.screen.height'), '^-?\d+$') AS INTEGER) AS device_screen_height
FROM documents
