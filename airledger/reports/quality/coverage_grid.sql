SELECT CAST(floor(latitude_2) AS INTEGER) AS lat_cell, CAST(floor(longitude_2) AS INTEGER) AS lon_cell, count(*) AS n,
       count(*) FILTER (destination = '') AS unmatched, count(DISTINCT nullif(transponder, '')) AS transponders,
       list(altitude_2 ORDER BY altitude_2 NULLS LAST)[(count(altitude_2) + 1) // 2] AS median_altitude
FROM ({{compared_flights}}) WHERE usable_2 GROUP BY 1, 2
