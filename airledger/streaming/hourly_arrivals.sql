SELECT destination, date_trunc('hour', lastseen) AS hour_start, count(*) AS arrivals, max(load_id) AS last_load_id
FROM ({{compared_flights}}) WHERE destination <> '' GROUP BY ALL
