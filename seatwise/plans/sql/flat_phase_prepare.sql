-- The flat wave's payment sheet.
-- uses: priced_routes
SELECT * EXCLUDE (phase) RENAME (route_code AS route_code_2, route_name AS route_name_2)
FROM priced_routes WHERE phase = 'phase2'
