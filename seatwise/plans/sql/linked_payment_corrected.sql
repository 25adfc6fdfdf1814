-- The linked wave's payment sheet with am and pm honoured and fares compared as numbers.
-- uses: priced_routes
SELECT * EXCLUDE (phase) FROM priced_routes WHERE phase = 'corrected'
