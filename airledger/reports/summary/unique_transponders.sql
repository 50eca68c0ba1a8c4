SELECT count(DISTINCT lower(icao24)) AS count_of_unique_transponders FROM flights
