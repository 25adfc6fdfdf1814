-- Subsidy hours without a headway.
-- uses: eligible_routes, stats_prepare
SELECT phase, route_code, needed::INTEGER AS start_hour,
    CASE WHEN count(s.phase) = 0 THEN 'no_route'
         WHEN count(*) FILTER (s.start_hour = needed) = 0 THEN 'no_hour'
         ELSE 'no_value' END AS reason
FROM (SELECT phase, route_code, unnest(range(tstart, tend)) AS needed FROM eligible_routes)
LEFT JOIN stats_prepare s USING (phase, route_code)
WHERE route_code IS NOT NULL AND needed BETWEEN 0 AND 23
GROUP BY phase, route_code, needed HAVING count(oaf) FILTER (s.start_hour = needed) = 0
