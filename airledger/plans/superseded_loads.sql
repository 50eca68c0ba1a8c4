-- The loads whose object key was loaded again later.
SELECT load_id FROM flight_loads
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY loaded_at DESC, load_id DESC) > 1
