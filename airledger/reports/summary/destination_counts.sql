SELECT upper(destination) AS destination, count(*) AS n FROM flights GROUP BY upper(destination)
