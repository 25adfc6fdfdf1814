-- Observed headways against the baseline.
-- uses: hourly_summary, stats_prepare
SELECT phase, route_code, count(*) AS n_hours, sum(n)::BIGINT AS n_departures, avg(baseline) AS baseline_headway,
    avg(mean) AS observed_headway, avg(mean) / nullif(avg(baseline), 0) AS ratio
FROM hourly_summary
JOIN (SELECT phase, route_code, start_hour AS hr, avg(oaf) AS baseline FROM stats_prepare GROUP BY ALL)
    USING (phase, route_code, hr)
WHERE baseline IS NOT NULL GROUP BY ALL
