SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, destination) AS INTEGER) AS rank,
       destination, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
FROM ({{compared_flights}}) WHERE origin <> '' AND destination <> ''
GROUP BY origin, destination
QUALIFY rank <= 3
