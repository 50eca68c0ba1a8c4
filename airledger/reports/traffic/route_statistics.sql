SELECT origin, destination, count(*) AS n, count(DISTINCT nullif(transponder, '')) AS transponders,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds,
       avg(CASE WHEN usable_1 AND usable_2 THEN 2 * 6371 * asin(sqrt(least(1,
           sin(radians(latitude_2 - latitude_1) / 2) ** 2
           + cos(radians(latitude_1)) * cos(radians(latitude_2)) * sin(radians(longitude_2 - longitude_1) / 2) ** 2
       ))) END) AS mean_km
FROM ({{compared_flights}}) WHERE origin <> '' AND destination <> '' AND seconds > 0
GROUP BY origin, destination
