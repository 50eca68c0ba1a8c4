WITH fleets AS (
    SELECT if(upper(trim(callsign, ' ')) GLOB '[A-Z][A-Z][A-Z][0-9]*', left(upper(trim(callsign, ' ')), 3), '') AS op,
           coalesce(upper(typecode), '') AS model, *
    FROM flights
), counted AS (
    SELECT {level: level, operator: if(level = 'type', NULL, op), typecode: if(level = 'operator', NULL, model)} AS grp,
           fleets.*
    FROM fleets, (VALUES ('operator'), ('type'), ('both')) AS levels (level)
)
SELECT grp.*, * EXCLUDE (grp) FROM ({{four_figures_per_group}})
