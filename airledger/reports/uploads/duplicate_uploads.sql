WITH contents AS (
    SELECT file_id, list_sort(list(regexp_replace(line, '\r$', ''))) AS content
    FROM landing_lines WHERE line_no > 1 GROUP BY file_id
)
SELECT file_id, len(content) AS data_lines, first(file_id) OVER same AS original_file_id,
       CASE WHEN file_id = first(file_id) OVER same THEN 'original'
            WHEN bucket = first(bucket) OVER same AND object_key = first(object_key) OVER same THEN 'same_key'
            ELSE 'other_key' END AS kind
FROM landing_files JOIN contents USING (file_id)
WINDOW same AS (PARTITION BY content ORDER BY landed_at, file_id)
