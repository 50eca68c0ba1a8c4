WITH served AS (
    SELECT row_count, CAST(last_transponder_seen_at AS VARCHAR) AS last_transponder_seen_at,
           count_of_unique_transponders, most_popular_destination, CAST(updated_at AS VARCHAR) AS last_updated
    FROM flight_metrics WHERE id = 1 AND row_count IS NOT NULL AND count_of_unique_transponders IS NOT NULL
), answer AS (
    SELECT CASE WHEN EXISTS (FROM served) THEN 200 WHEN EXISTS (FROM flight_metrics WHERE id = 1) THEN 500
                ELSE 404 END AS status_code
)
SELECT *, CAST(CASE status_code
               WHEN 200 THEN to_json(served)
               WHEN 404 THEN json_object('error', 'No summary data available. Refresh job may not have run yet.')
               ELSE json_object('error', 'The stored summary lacks a count.') END AS VARCHAR) AS body
FROM answer LEFT JOIN served ON true
