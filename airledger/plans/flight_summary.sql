WITH counted AS (FROM flights)
SELECT CAST(1 AS BIGINT) AS id, *, TIMESTAMP '2024-06-01' AS updated_at FROM ({{four_figures}})
