SELECT * EXCLUDE (load_id), count(*) AS copies, min(load_id) AS first_load_id, max(load_id) AS last_load_id
FROM flights GROUP BY ALL
