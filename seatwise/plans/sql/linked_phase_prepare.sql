-- The linked wave's payment sheet.
-- uses: priced_routes
SELECT * EXCLUDE (phase) FROM priced_routes WHERE phase = 'phase3'
