SELECT destination AS airport, list_sort(list(latitude_2))[(count(*) + 1) // 2] AS airport_latitude,
       list_sort(list(longitude_2))[(count(*) + 1) // 2] AS airport_longitude
FROM ({{compared_flights}}) WHERE usable_2 AND destination <> '' GROUP BY destination
