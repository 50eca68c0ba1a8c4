WITH dated AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS flown, origin, destination FROM ({{compared_flights}})
), months AS (
    SELECT DISTINCT flown AS month FROM dated WHERE flown - INTERVAL 1 MONTH IN (SELECT flown FROM dated)
), counts AS (
    SELECT month, origin, destination, count(*) FILTER (flown = month) AS n, count(*) FILTER (flown < month) AS n_before
    FROM months JOIN dated ON flown BETWEEN month - INTERVAL 1 MONTH AND month
    WHERE origin <> '' AND destination <> '' GROUP BY ALL
)
SELECT *, CASE WHEN n = n_before THEN 'same' WHEN n > n_before THEN if(n_before = 0, 'opened', 'up')
               ELSE if(n = 0, 'closed', 'down') END AS trend
FROM counts
