SELECT file_id, line_no, CASE WHEN rule IS NULL THEN TRY_CAST(left(day, 10) AS DATE) END AS day
FROM ({{raw_rows}})
LEFT JOIN (FROM ({{constraint_check}}) WHERE column_name = 'day') USING (file_id, line_no)
