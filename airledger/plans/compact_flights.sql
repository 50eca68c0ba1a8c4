SELECT load_id, count(*) AS row_count FROM flights WHERE load_id NOT IN ({{superseded_loads}}) GROUP BY load_id
