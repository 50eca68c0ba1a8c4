-- The flights as reports compare them: codes in one case, and blank where they are unknown.
SELECT coalesce(lower(icao24), '') AS transponder,
       coalesce(upper(trim(callsign, ' ')), '') AS callsign,
       coalesce(upper(registration), '') AS registration,
       coalesce(upper(origin), '') AS origin,
       coalesce(upper(destination), '') AS destination,
       date_diff('second', firstseen, lastseen) AS seconds,
       latitude_1 BETWEEN -90 AND 90 AND longitude_1 BETWEEN -180 AND 180
           AND NOT (latitude_1 = 0 AND longitude_1 = 0) AS usable_1,
       latitude_2 BETWEEN -90 AND 90 AND longitude_2 BETWEEN -180 AND 180
           AND NOT (latitude_2 = 0 AND longitude_2 = 0) AS usable_2,
       * EXCLUDE (icao24, callsign, registration, origin, destination)
FROM flights
