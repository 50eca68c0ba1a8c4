WITH fields AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE SELECT * FROM flights)
), reasons AS (
    SELECT file_id, line_no AS first_bad_line,
           'line ' || line_no || ' (' || string_agg(column_name || ': ' || rule, '; ' ORDER BY position) || ')' AS error
    FROM ({{constraint_check}}) LEFT JOIN fields USING (column_name) GROUP BY file_id, line_no
)
SELECT file_id, object_key, if(bad_lines = 0, 'loaded', 'rolled_back') AS status,
       if(bad_lines = 0, 200, 500) AS status_code, data_lines, bad_lines, first_bad_line,
       if(bad_lines = 0, data_lines, 0) AS rows_loaded, error
FROM ({{file_verdicts}}) LEFT JOIN reasons USING (file_id, first_bad_line) WHERE object_key LIKE '%.csv'
UNION ALL BY NAME
SELECT file_id, object_key, 'ignored' AS status, 0 AS rows_loaded FROM landing_files WHERE object_key NOT LIKE '%.csv'
