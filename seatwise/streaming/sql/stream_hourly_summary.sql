-- The hourly figures once all versions have arrived.
-- uses: hourly_summary
SELECT phase, route_code, hr, n, mean, p75 FROM hourly_summary
