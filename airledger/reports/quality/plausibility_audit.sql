WITH judged AS (
    SELECT load_id,
           NOT regexp_full_match(transponder, '[0-9a-f]{6}') AS address,
           lastseen <= firstseen OR lastseen > firstseen + INTERVAL 24 HOUR AS duration,
           day <> CAST(firstseen AS DATE) AND day <> CAST(lastseen AS DATE) AS dated,
           usable_1 IS FALSE OR usable_2 IS FALSE AS placed
    FROM ({{compared_flights}})
)
SELECT load_id, count(*) AS row_count, count(*) FILTER (address) AS bad_address,
       count(*) FILTER (duration) AS bad_duration, count(*) FILTER (dated) AS bad_day,
       count(*) FILTER (placed) AS bad_position, count(*) FILTER (address OR duration OR dated OR placed) AS implausible
FROM judged GROUP BY load_id
