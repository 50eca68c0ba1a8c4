SELECT known_only, first(destination ORDER BY n DESC, destination NULLS LAST) AS destination,
       coalesce(max(n), 0) AS n, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM (VALUES (false), (true)) AS contests (known_only)
LEFT JOIN ({{destination_counts}}) ON NOT known_only OR destination <> ''
GROUP BY known_only
