-- Both payment sheets, priced on the observed departures.
-- reads: hourly_summary as hourly_stats
-- uses: payment_info
SELECT * FROM payment_info
