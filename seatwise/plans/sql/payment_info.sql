-- The payment sheets of both waves.
-- uses: priced_routes
SELECT * FROM priced_routes WHERE phase <> 'corrected'
