WITH counted AS (
    SELECT l.load_id AS grp, f.* FROM flight_loads l JOIN flights f ON f.load_id <= l.load_id
    WHERE f.load_id IN (SELECT load_id FROM flight_loads)
)
SELECT load_id, loaded_at, (SELECT count(*) FROM flights f WHERE f.load_id = l.load_id) AS rows_added,
       coalesce(row_count, 0) AS row_count, last_transponder_seen_at,
       coalesce(count_of_unique_transponders, 0) AS count_of_unique_transponders, most_popular_destination
FROM flight_loads l LEFT JOIN ({{four_figures_per_group}}) ON grp = load_id
