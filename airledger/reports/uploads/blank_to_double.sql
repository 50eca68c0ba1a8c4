WITH faults AS (SELECT file_id, line_no, list(column_name) AS bad FROM ({{constraint_check}}) GROUP BY ALL)
SELECT file_id, line_no,
       if(list_contains(bad, 'latitude_1'), NULL, TRY_CAST(latitude_1 AS DOUBLE)) AS latitude_1,
       if(list_contains(bad, 'longitude_1'), NULL, TRY_CAST(longitude_1 AS DOUBLE)) AS longitude_1,
       if(list_contains(bad, 'altitude_1'), NULL, TRY_CAST(altitude_1 AS DOUBLE)) AS altitude_1,
       if(list_contains(bad, 'latitude_2'), NULL, TRY_CAST(latitude_2 AS DOUBLE)) AS latitude_2,
       if(list_contains(bad, 'longitude_2'), NULL, TRY_CAST(longitude_2 AS DOUBLE)) AS longitude_2,
       if(list_contains(bad, 'altitude_2'), NULL, TRY_CAST(altitude_2 AS DOUBLE)) AS altitude_2
FROM ({{raw_rows}}) LEFT JOIN faults USING (file_id, line_no)
