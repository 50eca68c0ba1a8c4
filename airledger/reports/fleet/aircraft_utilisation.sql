WITH dated AS (
    SELECT *, unnest(range(date_trunc('day', firstseen), lastseen, INTERVAL 1 DAY)) AS midnight
    FROM ({{compared_flights}}) WHERE transponder <> '' AND seconds BETWEEN 1 AND 86400
), changes AS (
    SELECT transponder, midnight, unnest([1, -1]) AS change,
           unnest([greatest(firstseen, midnight), least(lastseen, midnight + INTERVAL 1 DAY)]) AS instant
    FROM dated
), levels AS (
    SELECT transponder, midnight, sum(sum(change)) OVER w AS level,
           date_diff('second', instant, lead(instant) OVER w) AS lasts
    FROM changes GROUP BY transponder, midnight, instant
    WINDOW w AS (PARTITION BY transponder, midnight ORDER BY instant)
)
SELECT transponder, CAST(midnight AS DATE) AS flight_date,
       CAST(sum(lasts) FILTER (level > 0) AS BIGINT) AS airborne_seconds, count(*) FILTER (level = 0) AS spells
FROM levels GROUP BY ALL
