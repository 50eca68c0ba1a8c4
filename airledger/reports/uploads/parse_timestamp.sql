SELECT r.file_id, r.line_no,
       CASE WHEN a.rule IS NULL THEN TRY_CAST(left(firstseen, 19) AS TIMESTAMP) END AS firstseen,
       CASE WHEN b.rule IS NULL THEN TRY_CAST(left(lastseen, 19) AS TIMESTAMP) END AS lastseen
FROM ({{raw_rows}}) r
LEFT JOIN (FROM ({{constraint_check}}) WHERE column_name = 'firstseen') a USING (file_id, line_no)
LEFT JOIN (FROM ({{constraint_check}}) WHERE column_name = 'lastseen') b USING (file_id, line_no)
