-- The four figures over the rows of "counted", which the including statement defines.
SELECT count(*) AS row_count,
       max(lastseen) AS last_transponder_seen_at,
       count(DISTINCT lower(icao24)) AS count_of_unique_transponders,
       (SELECT first(code ORDER BY n DESC, code NULLS LAST)
        FROM (SELECT upper(destination) AS code, count(*) AS n FROM counted GROUP BY ALL)) AS most_popular_destination
FROM counted
