-- The seats to buy per priced route and hour.
-- uses: priced_hours
SELECT * EXCLUDE (mean_headway, computed_target, overridden) FROM priced_hours WHERE phase <> 'corrected'
