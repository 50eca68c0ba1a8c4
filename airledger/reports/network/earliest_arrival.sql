WITH RECURSIVE legs AS (
    FROM ({{compared_flights}}) WHERE origin <> '' AND destination <> '' AND origin <> destination AND seconds > 0
), hub AS (
    SELECT origin AS source FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), best (airport, arrival, fewest, taken) USING KEY (airport) AS (
    SELECT destination, min(lastseen), 1, 1 FROM legs JOIN hub ON origin = source GROUP BY destination
    UNION ALL
    SELECT l.destination, min(l.lastseen), coalesce(known.fewest, b.taken + 1), b.taken + 1
    FROM best b
    JOIN legs l ON l.origin = b.airport AND l.firstseen >= b.arrival + INTERVAL 2700 SECOND
    LEFT JOIN recurring.best known ON known.airport = l.destination
    WHERE known.airport IS NULL OR l.lastseen < known.arrival
    GROUP BY l.destination, known.fewest, b.taken
)
SELECT airport, source, arrival AS earliest_arrival, fewest AS fewest_flights FROM best JOIN hub ON airport <> source
