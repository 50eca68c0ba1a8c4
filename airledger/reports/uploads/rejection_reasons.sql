WITH found AS ({{constraint_check}})
SELECT column_name, rule, count(*) AS lines, count(DISTINCT file_id) AS files,
       count(DISTINCT file_id) FILTER (faults = 1) AS sole_cause
FROM found JOIN (SELECT file_id, count(DISTINCT (column_name, rule)) AS faults FROM found GROUP BY ALL) USING (file_id)
GROUP BY column_name, rule
