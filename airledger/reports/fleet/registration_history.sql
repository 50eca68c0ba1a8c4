WITH sightings AS (
    SELECT transponder, firstseen, min(registration) AS registration
    FROM ({{compared_flights}}) WHERE transponder <> '' AND registration <> '' GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY transponder ORDER BY firstseen)
              - row_number() OVER (PARTITION BY transponder, registration ORDER BY firstseen) AS run
    FROM sightings
)
SELECT transponder, min(firstseen) AS valid_from,
       lead(min(firstseen)) OVER (PARTITION BY transponder ORDER BY min(firstseen)) AS valid_to,
       registration, count(*) AS sightings
FROM runs GROUP BY transponder, registration, run
