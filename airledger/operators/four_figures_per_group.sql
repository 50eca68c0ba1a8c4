-- The four figures for each value of "grp" in "counted", which the including statement defines.
SELECT *
FROM (SELECT grp, count(*) AS row_count, max(lastseen) AS last_transponder_seen_at,
             count(DISTINCT lower(icao24)) AS count_of_unique_transponders
      FROM counted GROUP BY grp)
JOIN (SELECT grp, first(code ORDER BY n DESC, code NULLS LAST) AS most_popular_destination
      FROM (SELECT grp, upper(destination) AS code, count(*) AS n FROM counted GROUP BY ALL)
      GROUP BY grp) USING (grp)
