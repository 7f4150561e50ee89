-- Every line of the branch files, with its unquoted fields.
SELECT *,
    line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
    regexp_full_match(line_text, '[\s\v]*') AS is_blank,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
FROM branch_file_lines
