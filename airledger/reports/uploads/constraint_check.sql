WITH cells AS (
    SELECT * FROM ({{raw_rows}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_id, line_no))))
), judged AS (
    SELECT file_id, line_no, column_name,
           CASE
               WHEN column_name IN ('firstseen', 'lastseen', 'day') AND coalesce(value, '') = '' THEN 'missing'
               WHEN column_name IN ('firstseen', 'lastseen') THEN
                   if(CAST(try_strptime(left(value, 19), '%Y-%m-%d %H:%M:%S') AS VARCHAR) = left(value, 19)
                      AND length(value) >= 19, NULL, 'bad_time')
               WHEN column_name = 'day' THEN
                   if(CAST(TRY_CAST(left(value, 10) AS DATE) AS VARCHAR) = left(value, 10)
                      AND length(value) >= 10, NULL, 'bad_time')
               WHEN column_name LIKE '%itude%' THEN
                   if(coalesce(value, '') = ''
                      OR regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(TRY_CAST(value AS DOUBLE)), NULL, 'bad_number')
               WHEN length(value) > if(column_name IN ('origin', 'destination'), 4, 20) THEN 'too_long'
           END AS rule,
           value
    FROM cells
)
SELECT * FROM judged WHERE rule IS NOT NULL
UNION ALL
SELECT file_id, line_no, 'line', 'field_count', NULL FROM ({{line_fields}}) WHERE len(f) <> 16
