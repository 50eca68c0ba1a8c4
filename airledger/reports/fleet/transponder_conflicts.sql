WITH tracks AS (
    SELECT DISTINCT transponder, callsign, firstseen, lastseen
    FROM ({{compared_flights}}) WHERE transponder <> '' AND callsign <> '' AND seconds > 0
), judged AS (
    SELECT transponder,
           (SELECT min(greatest(a.firstseen, b.firstseen)) FROM tracks b
            WHERE b.transponder = a.transponder AND b.callsign <> a.callsign
              AND b.firstseen < a.lastseen AND a.firstseen < b.lastseen) AS conflict_at
    FROM tracks a
)
SELECT transponder, count(*) AS tracks, count(conflict_at) AS conflicting_tracks, min(conflict_at) AS first_conflict_at
FROM judged GROUP BY transponder HAVING count(conflict_at) > 0
