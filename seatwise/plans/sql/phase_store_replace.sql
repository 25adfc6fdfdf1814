-- The stored payments after the linked wave was replaced by its corrected prices.
-- uses: priced_routes
SELECT * REPLACE (IF(phase = 'corrected', 'phase3', phase) AS phase) FROM priced_routes p WHERE p.phase <> 'phase3'
