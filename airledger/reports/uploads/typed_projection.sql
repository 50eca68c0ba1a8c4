SELECT * REPLACE (
    TRY_CAST(left(firstseen, 19) AS TIMESTAMP) AS firstseen,
    TRY_CAST(left(lastseen, 19) AS TIMESTAMP) AS lastseen,
    TRY_CAST(left(day, 10) AS DATE) AS day,
    TRY_CAST(latitude_1 AS DOUBLE) AS latitude_1, TRY_CAST(latitude_2 AS DOUBLE) AS latitude_2,
    TRY_CAST(longitude_1 AS DOUBLE) AS longitude_1, TRY_CAST(longitude_2 AS DOUBLE) AS longitude_2,
    TRY_CAST(altitude_1 AS DOUBLE) AS altitude_1, TRY_CAST(altitude_2 AS DOUBLE) AS altitude_2)
FROM ({{raw_rows}}) ANTI JOIN ({{constraint_check}}) USING (file_id, line_no)
