WITH RECURSIVE links AS (
    SELECT DISTINCT origin, destination FROM ({{compared_flights}})
    WHERE origin <> '' AND destination <> '' AND origin <> destination
), either_way AS (
    FROM links UNION SELECT destination, origin FROM links
), reaches (airport, other) AS (
    SELECT origin, origin FROM either_way
    UNION
    SELECT airport, destination FROM reaches JOIN links ON origin = other
), touches (airport, other) AS (
    SELECT origin, origin FROM either_way
    UNION
    SELECT airport, destination FROM touches JOIN either_way ON origin = other
)
SELECT *
FROM (SELECT airport, min(other) AS component, count(*) AS component_size FROM touches GROUP BY airport)
JOIN (SELECT airport, min(other) AS strong_component, count(*) AS strong_size
      FROM (FROM reaches INTERSECT SELECT other, airport FROM reaches) GROUP BY airport) USING (airport)
