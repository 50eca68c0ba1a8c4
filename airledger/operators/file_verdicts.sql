-- Every landing file with its numbers of data lines and of bad ones.
SELECT f.*, count(l.line_no) AS data_lines, count(b.line_no) AS bad_lines, min(b.line_no) AS first_bad_line
FROM landing_files f
LEFT JOIN landing_lines l ON l.file_id = f.file_id AND l.line_no > 1
LEFT JOIN (SELECT DISTINCT file_id, line_no FROM ({{constraint_check}})) b
       ON b.file_id = l.file_id AND b.line_no = l.line_no
GROUP BY ALL
