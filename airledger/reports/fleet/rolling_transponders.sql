WITH seen AS (SELECT DISTINCT day AS seen_on, lower(icao24) AS transponder FROM flights)
SELECT day,
       count(DISTINCT transponder) FILTER (seen_on = day) AS active_1d,
       count(DISTINCT transponder) FILTER (seen_on > day - 7) AS active_7d,
       count(DISTINCT transponder) FILTER (seen_on > day - 28) AS active_28d,
       count(DISTINCT transponder) - count(DISTINCT transponder) FILTER (seen_on < day) AS first_timers,
       count(DISTINCT transponder) AS seen_so_far
FROM (SELECT DISTINCT day FROM flights) JOIN seen ON seen_on <= day
GROUP BY day
