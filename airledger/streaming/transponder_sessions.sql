WITH flown AS (
    FROM ({{compared_flights}}) WHERE transponder <> '' AND seconds >= 0
), starts AS (
    SELECT DISTINCT transponder, firstseen AS session_start FROM flown f
    WHERE NOT EXISTS (FROM flown e WHERE e.transponder = f.transponder AND e.firstseen < f.firstseen
                                     AND f.firstseen <= e.lastseen + INTERVAL 4 HOUR)
)
SELECT f.transponder, session_start, max(lastseen) AS session_end, count(*) AS n
FROM flown f ASOF JOIN starts s ON s.transponder = f.transponder AND f.firstseen >= session_start
GROUP BY ALL
