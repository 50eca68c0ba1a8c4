WITH counted AS (FROM flights)
SELECT row_count, most_popular_destination FROM ({{four_figures}})
