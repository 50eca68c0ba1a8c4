SELECT f.file_id, count(t.line_no) AS rows_loaded, count(l.line_no) - count(t.line_no) AS lines_quarantined,
       coalesce(list(l.line_no ORDER BY l.line_no) FILTER (l.line_no IS NOT NULL AND t.line_no IS NULL), [])
           AS quarantined_line_nos,
       max(t.lastseen) AS last_seen
FROM landing_files f
LEFT JOIN landing_lines l ON l.file_id = f.file_id AND l.line_no > 1
LEFT JOIN ({{typed_projection}}) t ON t.file_id = l.file_id AND t.line_no = l.line_no
WHERE object_key LIKE '%.csv' GROUP BY f.file_id
