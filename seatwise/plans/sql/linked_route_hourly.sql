-- The linked wave's statistics inside treatment windows.
-- uses: linked_roster_prepare, stats_prepare
SELECT r.park_name, r.branch_code, r.stage, r.route_code, r.route_name, strata, treat_route, treatment_window,
    start_hour, 1 AS in_treatment_window, n_obs, oaf, iqr_oaf, p25_oaf, p50_oaf, p75_oaf, route_fare, tstart, tend
FROM linked_roster_prepare r JOIN stats_prepare s ON r.route_code = s.route_code
WHERE phase = 'phase3' AND tstart <= start_hour AND start_hour < tend
