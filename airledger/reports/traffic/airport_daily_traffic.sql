WITH daily AS (
    SELECT airport, CAST(moment AS DATE) AS traffic_date, count(*) FILTER (departs) AS departures,
           count(*) FILTER (NOT departs) AS arrivals
    FROM ({{movements}}) GROUP BY ALL
)
SELECT d.*, sum(w.departures + w.arrivals) / 7 AS mean_movements_7d
FROM daily d JOIN daily w ON w.airport = d.airport AND w.traffic_date BETWEEN d.traffic_date - 6 AND d.traffic_date
GROUP BY ALL
