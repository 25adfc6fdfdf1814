-- The prepared rosters of both waves.
-- uses: flat_roster_prepare, linked_roster_prepare
SELECT 'phase2' AS phase, taxi_park, stage, branch_code, strata, route_code, route_name, treatment_window, tstart,
    tend, route_fare::VARCHAR AS route_fare
FROM flat_roster_prepare
UNION ALL
SELECT 'phase3', park_name, stage, branch_code, strata, route_code, route_name, treatment_window, tstart, tend,
    route_fare
FROM linked_roster_prepare
