SELECT * EXCLUDE (id) FROM ({{flight_summary}})
