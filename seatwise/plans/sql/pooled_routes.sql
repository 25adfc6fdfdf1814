-- Headways and fare per priced route and hour.
-- uses: merged_hourly
SELECT * EXCLUDE (target_freq_route, calculated_payments) FROM merged_hourly
