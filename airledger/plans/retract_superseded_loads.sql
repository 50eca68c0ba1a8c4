WITH superseded AS ({{superseded_loads}}),
counted AS (FROM flights WHERE load_id NOT IN (FROM superseded))
SELECT (SELECT count(*) FROM superseded) AS loads_retracted,
       (SELECT count(*) FROM flights) - row_count AS rows_deleted, *
FROM ({{four_figures}})
