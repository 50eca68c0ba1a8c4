WITH counted AS (
    SELECT {grain: grain, period_start: CAST(date_trunc(grain, day) AS DATE)} AS grp, flights.*
    FROM flights, (VALUES ('day'), ('week'), ('month')) AS grains (grain)
)
SELECT grp.*, * EXCLUDE (grp) FROM ({{four_figures_per_group}})
UNION ALL
SELECT 'all', NULL, * FROM (WITH counted AS (FROM flights) {{four_figures}})
