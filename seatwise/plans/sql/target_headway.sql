-- The target of each priced route.
-- uses: priced_hours
SELECT phase, park_name, branch_code, stage, strata, route_code, route_name, tstart, tend,
    max(COLUMNS(['mean_headway', 'computed_target', 'overridden', 'target_freq_route']))
FROM priced_hours WHERE phase <> 'corrected' GROUP BY ALL
