WITH counted AS (
    SELECT grp, f.* FROM (SELECT DISTINCT loaded_at AS grp FROM flight_loads)
    JOIN flight_loads l ON l.loaded_at <= grp JOIN flights f USING (load_id)
), requests AS (
    SELECT *, (SELECT max(loaded_at) FROM flight_loads WHERE loaded_at <= requested_at) AS last_updated
    FROM summary_requests
)
SELECT request_id, if(last_updated IS NULL, 404, 200) AS status_code,
       if(last_updated IS NULL, NULL, coalesce(row_count, 0)) AS row_count, last_transponder_seen_at,
       if(last_updated IS NULL, NULL, coalesce(count_of_unique_transponders, 0)) AS count_of_unique_transponders,
       most_popular_destination, last_updated,
       (epoch_us(requested_at) - epoch_us(last_updated)) // 1000000 AS age_seconds
FROM requests LEFT JOIN ({{four_figures_per_group}}) ON grp = last_updated
