SELECT max(lastseen) AS last_transponder_seen_at FROM flights
