WITH airports (airport, lat, lon) AS ({{airport_locations}}),
ends AS (
    SELECT lastseen, latitude_2, longitude_2, count(*) AS n
    FROM ({{compared_flights}}) WHERE usable_2 AND destination = '' GROUP BY ALL
), pairs AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - latitude_2) / 2) ** 2
              + cos(radians(lat)) * cos(radians(latitude_2)) * sin(radians(lon - longitude_2) / 2) ** 2))) AS km
    FROM ends LEFT JOIN airports ON true
)
SELECT lastseen, latitude_2, longitude_2, n,
       first(airport ORDER BY km, airport) FILTER (km <= 10) AS airport, min(km) FILTER (km <= 10) AS distance_km
FROM pairs GROUP BY ALL
