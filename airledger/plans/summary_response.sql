SELECT row_count, CAST(last_transponder_seen_at AS VARCHAR) AS last_transponder_seen_at, count_of_unique_transponders,
       most_popular_destination, CAST(updated_at AS VARCHAR) AS last_updated
FROM ({{flight_summary}})
