-- The route-hours of both waves under their priced code, and of the linked wave once more as 'corrected'.
-- uses: flat_route_hourly, linked_route_hourly
SELECT 'phase2' AS phase, park_name, branch_code, stage, strata, route_code_2 AS route_code,
    route_name_2 AS route_name, tstart, tend, start_hour, n_obs, oaf, p75_oaf, route_fare
FROM flat_route_hourly
UNION ALL
SELECT 'phase3', park_name, branch_code, stage, strata, route_code, route_name, tstart, tend, start_hour, n_obs,
    oaf, p75_oaf, fare
FROM linked_route_hourly LEFT JOIN fare_parse ON phase = 'phase3' AND fare_text = route_fare
UNION ALL
SELECT 'corrected', r.park_name, r.branch_code, r.stage, strata, r.route_code, r.route_name, clock_start, clock_end,
    start_hour, n_obs, oaf, p75_oaf, top_fare
FROM linked_roster_prepare r
JOIN window_parse w ON w.phase = 'phase3' AND window_text = treatment_window
JOIN stats_prepare s ON s.phase = 'phase3' AND r.route_code = s.route_code
LEFT JOIN fare_parse f ON f.phase = 'phase3' AND fare_text = route_fare
WHERE clock_start <= start_hour AND start_hour < clock_end
