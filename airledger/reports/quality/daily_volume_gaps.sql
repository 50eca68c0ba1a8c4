WITH dates AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM flights
), volumes AS (
    SELECT day, count(load_id) AS row_count FROM dates LEFT JOIN flights USING (day) GROUP BY day
), based AS (
    SELECT *, if(count(*) OVER week = 7, avg(row_count) OVER week, NULL) AS baseline
    FROM volumes WINDOW week AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < baseline THEN 'low' ELSE 'ok' END AS status
FROM based
