-- Observed hours inside and outside each route's window.
-- uses: eligible_routes, stats_prepare
SELECT r.*, start_hour, avg(oaf) AS oaf, IF(tstart <= start_hour AND start_hour < tend, 1, 0) AS in_treatment_window
FROM (SELECT DISTINCT phase, route_code, tstart, tend FROM eligible_routes) r
JOIN stats_prepare s ON r.phase = s.phase AND r.route_code IS NOT DISTINCT FROM s.route_code GROUP BY ALL
