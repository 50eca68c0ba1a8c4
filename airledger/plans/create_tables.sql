WITH described AS (
    SELECT 'flights' AS table_name, row_number() OVER () AS position, *, (SELECT count(*) FROM flights) AS table_rows
    FROM (DESCRIBE SELECT * EXCLUDE (load_id) FROM flights)
    UNION ALL
    SELECT 'flight_metrics', row_number() OVER (), *, (SELECT count(*) FROM flight_metrics)
    FROM (DESCRIBE SELECT * FROM flight_metrics)
)
SELECT table_name, column_name, CAST(position AS INTEGER) AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       column_name IN ('firstseen', 'lastseen', 'day', 'id') AS required,
       CASE WHEN column_name IN ('origin', 'destination') THEN 4 WHEN column_name = 'most_popular_destination' THEN 50
            WHEN column_type = 'VARCHAR' THEN 20 END AS max_length,
       table_rows
FROM described
