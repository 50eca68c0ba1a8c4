WITH present AS (
    SELECT unnest(range(date_trunc('hour', firstseen), lastseen, INTERVAL 1 HOUR)) AS hour_start, firstseen, lastseen
    FROM ({{compared_flights}}) WHERE seconds BETWEEN 1 AND 86400
), levels AS (
    SELECT hour_start, instant, count(*) AS n, count(*) FILTER (firstseen <= instant AND instant < lastseen) AS airborne
    FROM (SELECT DISTINCT hour_start, greatest(hour_start, firstseen) AS instant FROM present)
    JOIN present USING (hour_start) GROUP BY ALL
)
SELECT hour_start, n, max(airborne) AS peak_airborne, first(instant ORDER BY airborne DESC, instant) AS peak_at
FROM levels GROUP BY ALL
