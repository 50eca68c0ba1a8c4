WITH counted AS (SELECT load_id AS grp, * FROM flights)
SELECT * RENAME (grp AS load_id), TIMESTAMP '2024-06-01' AS updated_at FROM ({{four_figures_per_group}})
