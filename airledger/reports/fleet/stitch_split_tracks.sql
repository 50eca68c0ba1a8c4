WITH pieces AS (
    SELECT DISTINCT transponder, firstseen, lastseen, callsign, origin, destination
    FROM ({{compared_flights}}) WHERE transponder <> '' AND seconds >= 0
), linked AS (
    SELECT *, row_number() OVER w AS place,
           callsign <> '' AND callsign = lag(callsign) OVER w AND origin = '' AND lag(destination) OVER w = ''
               AND date_diff('second', lag(lastseen) OVER w, firstseen) BETWEEN 0 AND 1800 AS continues
    FROM pieces WINDOW w AS (PARTITION BY transponder ORDER BY firstseen, lastseen, callsign, origin, destination)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY transponder ORDER BY place) AS flight_no
    FROM linked
)
SELECT transponder, flight_no, arg_min(callsign, place) AS callsign, arg_min(origin, place) AS origin,
       arg_max(destination, place) AS destination, arg_min(firstseen, place) AS firstseen,
       arg_max(lastseen, place) AS lastseen, count(*) AS pieces
FROM numbered GROUP BY transponder, flight_no
