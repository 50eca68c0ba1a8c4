SELECT * FROM flights WHERE load_id IN (SELECT load_id FROM flight_loads WHERE loaded_at <= TIMESTAMP '2024-03-15')
