WITH days AS (
    SELECT day, count(*) AS row_count, count(DISTINCT load_id) AS loads, min(loaded_at) AS first_loaded_at,
           max(loaded_at) AS last_loaded_at, list_sort(list(date_diff('second', lastseen, loaded_at))) AS delays
    FROM flights JOIN flight_loads USING (load_id) GROUP BY day
)
SELECT * EXCLUDE (delays), delays[(row_count + 1) // 2] AS median_delay_seconds,
       delays[(99 * row_count + 99) // 100] AS p99_delay_seconds, delays[-1] AS max_delay_seconds
FROM days
