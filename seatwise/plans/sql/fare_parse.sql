-- The amount of each typed fare.
WITH texts AS (
    SELECT 'phase2' AS phase, route_fare AS fare_text, [route_fare] AS pieces, count(*) AS n_rows
    FROM route_roster GROUP BY route_fare
    UNION ALL
    SELECT 'phase3', fares, string_split(fares, '-'), count(*) FROM route_list GROUP BY fares
)
SELECT phase, fare_text, n_rows,
    try_cast(regexp_extract(list_max(pieces), '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS fare,
    list_max([try_cast(regexp_extract(p, '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) FOR p IN pieces]) AS top_fare
FROM texts
