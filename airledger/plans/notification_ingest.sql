WITH named AS (
    SELECT r.*, f.file_id, f.data_lines, f.bad_lines
    FROM ({{event_records}}) r
    LEFT JOIN ({{file_verdicts}}) f ON f.bucket = r.bucket AND f.object_key = r.object_key AND landed_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY notification_id, position ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT notification_id, position, CASE WHEN NOT valid THEN 400 WHEN bad_lines = 0 THEN 200 ELSE 500 END AS status_code,
       file_id, if(bad_lines = 0 AND row_number() OVER turns = 1, data_lines, 0) AS rows_loaded
FROM named WINDOW turns AS (PARTITION BY file_id ORDER BY received_at, notification_id, position)
