SELECT lower(icao24) AS transponder, * FROM flights WHERE icao24 <> ''
QUALIFY count(*) OVER (PARTITION BY transponder, firstseen) = row_number() OVER (
    PARTITION BY transponder, firstseen
    ORDER BY load_id, lastseen,
             callsign NULLS FIRST, number NULLS FIRST, icao24 NULLS FIRST, registration NULLS FIRST,
             typecode NULLS FIRST, origin NULLS FIRST, destination NULLS FIRST, day NULLS FIRST,
             latitude_1 NULLS FIRST, longitude_1 NULLS FIRST, altitude_1 NULLS FIRST,
             latitude_2 NULLS FIRST, longitude_2 NULLS FIRST, altitude_2 NULLS FIRST)
