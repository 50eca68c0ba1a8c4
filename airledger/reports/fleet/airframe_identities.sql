WITH RECURSIVE pairs AS (
    SELECT DISTINCT transponder, nullif(registration, '') AS registration
    FROM ({{compared_flights}}) WHERE transponder <> ''
), linked (transponder, other) AS (
    SELECT transponder, transponder FROM pairs
    UNION
    SELECT l.transponder, b.transponder
    FROM linked l JOIN pairs a ON a.transponder = l.other JOIN pairs b ON b.registration = a.registration
)
SELECT l.transponder, min(other) AS group_id, count(DISTINCT other) AS transponders,
       count(DISTINCT registration) AS registrations
FROM linked l JOIN pairs p ON p.transponder = l.other GROUP BY l.transponder
