-- The flat wave's statistics inside treatment windows.
-- uses: flat_roster_prepare, stats_prepare
SELECT s.park_name, s.branch_code, s.stage, r.route_code, s.route_name, route_code_2, route_name_2, strata,
    treat_route, treatment_window, start_hour, 1 AS in_treatment_window, n_obs, oaf, iqr_oaf, p25_oaf, p50_oaf,
    p75_oaf, route_fare, tstart, tend
FROM flat_roster_prepare r JOIN stats_prepare s ON r.route_code IS NOT DISTINCT FROM s.route_code
WHERE phase = 'phase2' AND tstart <= start_hour AND start_hour < tend
