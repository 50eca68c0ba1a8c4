SELECT lower(icao24) AS transponder, count(*) OVER own AS n, min(firstseen) OVER own AS first_seen,
       lastseen AS last_seen, upper(destination) AS destination, latitude_2 AS latitude, longitude_2 AS longitude
FROM flights WHERE icao24 <> ''
WINDOW own AS (PARTITION BY lower(icao24))
QUALIFY n = row_number() OVER (
    PARTITION BY lower(icao24)
    ORDER BY lastseen, load_id, upper(destination) NULLS FIRST, latitude_2 NULLS FIRST, longitude_2 NULLS FIRST)
