-- Each departure from and arrival at a known airport.
SELECT upper(origin) AS airport, firstseen AS moment, true AS departs FROM flights WHERE origin <> ''
UNION ALL
SELECT upper(destination), lastseen, false FROM flights WHERE destination <> ''
