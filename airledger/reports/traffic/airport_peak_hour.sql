WITH hours AS (
    SELECT airport, moment, count(*) OVER (
               PARTITION BY airport ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING) AS n
    FROM ({{movements}})
)
SELECT airport, count(*) AS movements, max(n) AS peak_movements, first(moment ORDER BY n DESC, moment) AS peak_start
FROM hours GROUP BY airport
