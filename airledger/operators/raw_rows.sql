-- The data lines with 16 fields, as text.
SELECT file_id, line_no,
       f[1] AS callsign, f[2] AS number, f[3] AS icao24, f[4] AS registration, f[5] AS typecode,
       f[6] AS origin, f[7] AS destination, f[8] AS firstseen, f[9] AS lastseen, f[10] AS day,
       f[11] AS latitude_1, f[12] AS longitude_1, f[13] AS altitude_1,
       f[14] AS latitude_2, f[15] AS longitude_2, f[16] AS altitude_2
FROM ({{line_fields}})
WHERE len(f) = 16
