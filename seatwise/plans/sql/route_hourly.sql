-- The in-window statistics of both waves.
-- uses: flat_route_hourly, linked_route_hourly
SELECT 'phase2' AS phase, * FROM flat_route_hourly
UNION ALL BY NAME
SELECT 'phase3' AS phase, route_code AS route_code_2, route_name AS route_name_2, h.* REPLACE (fare AS route_fare)
FROM linked_route_hourly h LEFT JOIN fare_parse f ON f.phase = 'phase3' AND fare_text = h.route_fare
