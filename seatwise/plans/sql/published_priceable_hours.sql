-- The reloaded hourly files under their priced code.
-- uses: route_hourly_csv_reload
SELECT * REPLACE (route_code_2 AS route_code, route_name_2 AS route_name) FROM route_hourly_csv_reload
