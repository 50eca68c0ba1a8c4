SELECT strftime(day, '%Y-%m') AS month, * EXCLUDE (load_id) FROM flights
