WITH lines AS (
    SELECT file_id, lower(icao24) AS transponder, firstseen, row(*COLUMNS(* EXCLUDE (file_id, line_no))) AS flight
    FROM ({{typed_projection}})
), stored AS (
    SELECT lower(icao24) AS transponder, firstseen, row(*COLUMNS(* EXCLUDE (load_id))) AS flight FROM flights
), judged AS (
    SELECT file_id,
           CASE WHEN EXISTS (FROM stored s WHERE s.flight IS NOT DISTINCT FROM l.flight) THEN 'stored'
                WHEN EXISTS (FROM stored s WHERE s.transponder = l.transponder AND s.firstseen = l.firstseen)
                     AND transponder <> '' THEN 'changed'
                ELSE 'fresh' END AS kind
    FROM lines l
)
SELECT file_id, count(*) FILTER (kind = 'stored') AS already_stored, count(*) FILTER (kind = 'changed') AS changed,
       count(*) FILTER (kind = 'fresh') AS fresh
FROM landing_files LEFT JOIN judged USING (file_id)
WHERE object_key LIKE '%.csv'
GROUP BY file_id
