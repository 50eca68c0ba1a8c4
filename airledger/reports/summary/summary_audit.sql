WITH counted AS (FROM flights),
actual AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({{four_figures}}))
    UNPIVOT INCLUDE NULLS (actual FOR metric IN (COLUMNS(*)))
), kept AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM flight_metrics WHERE id = 1)
    UNPIVOT INCLUDE NULLS ("stored" FOR metric IN (COLUMNS(*)))
)
SELECT metric, "stored", actual, upper("stored") IS NOT DISTINCT FROM upper(actual) AS matches
FROM actual LEFT JOIN kept USING (metric)
