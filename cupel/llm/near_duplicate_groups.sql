WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT a.row_no AS a, b.row_no AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(row_no, other) AS (
    SELECT row_no, row_no FROM shingled
    UNION
    SELECT row_no, b FROM reached JOIN links ON a = other
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, min(worded.doc_id) AS component_id
FROM shingled own JOIN reached USING (row_no) JOIN worded ON worded.row_no = other
GROUP BY own.row_no, own.doc_id, len(own.shingles)
