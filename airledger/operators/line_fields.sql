-- Every data line with the list of its fields.
SELECT file_id, line_no,
       list_transform(
           list_transform(
               regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda x: CASE WHEN x LIKE '"%"' THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END),
           lambda x: CASE WHEN x NOT IN ('\N', 'NULL') THEN x END) AS f
FROM landing_lines
WHERE line_no > 1
