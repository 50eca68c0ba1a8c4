WITH cells AS (
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (load_id)) AS VARCHAR) FROM flights)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT column_name, cells.column_name IS NOT NULL AS present, value,
           if(column_type = 'VARCHAR', value, NULL) AS text,
           if(column_type = 'DOUBLE', TRY_CAST(value AS DOUBLE), NULL) AS number,
           if(column_type IN ('TIMESTAMP', 'DATE'), TRY_CAST(value AS TIMESTAMP), NULL) AS moment
    FROM (DESCRIBE SELECT * EXCLUDE (load_id) FROM flights) LEFT JOIN cells USING (column_name)
)
SELECT column_name, count(*) FILTER (present) AS row_count, count(*) FILTER (present AND value IS NULL) AS null_count,
       count(*) FILTER (text = '') AS blank_count,
       count(DISTINCT text) + count(DISTINCT number) + count(DISTINCT moment) AS distinct_count,
       CAST(max(length(text)) AS INTEGER) AS max_length, min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time
FROM typed GROUP BY column_name
