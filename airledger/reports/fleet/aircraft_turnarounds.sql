WITH legs AS (
    SELECT DISTINCT transponder, firstseen, lastseen, origin, destination
    FROM ({{compared_flights}}) WHERE transponder <> '' AND seconds > 0
), stays AS (
    SELECT destination AS airport, lead(origin) OVER w AS leaves,
           date_diff('second', lastseen, lead(firstseen) OVER w) AS ground
    FROM legs WINDOW w AS (PARTITION BY transponder ORDER BY firstseen, lastseen, origin, destination)
)
SELECT airport, count(*) AS turnarounds, list_sort(list(ground))[(count(*) + 1) // 2] AS median_ground_seconds,
       avg(ground) AS mean_ground_seconds
FROM stays WHERE airport <> '' AND airport = leaves AND ground BETWEEN 0 AND 86400 GROUP BY airport
