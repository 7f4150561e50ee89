WITH lines AS ${branch_lines}
SELECT h.file_name, len(h.fields)::INTEGER AS header_fields,
    count(*) FILTER (NOT l.is_blank AND len(l.fields) = len(h.fields)) AS good_lines,
    count(*) FILTER (NOT l.is_blank AND len(l.fields) < len(h.fields)) AS short_lines,
    count(*) FILTER (NOT l.is_blank AND len(l.fields) > len(h.fields)) AS long_lines,
    count(*) FILTER (l.is_blank) AS blank_lines
FROM lines h LEFT JOIN lines l ON l.file_name = h.file_name AND NOT l.is_header
WHERE h.is_header GROUP BY h.file_name, h.fields
