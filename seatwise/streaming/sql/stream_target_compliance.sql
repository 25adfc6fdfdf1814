-- The daily compliance once all versions have arrived.
-- uses: departure_ingest, merged_hourly
WITH priced AS (
    SELECT obs_id, phase, hr, route_code_2 AS code FROM departure_ingest JOIN flat_roster_prepare USING (route_code)
    WHERE phase = 'phase2'
    UNION ALL
    SELECT obs_id, phase, hr, route_code FROM departure_ingest WHERE phase = 'phase3'
), targets AS (
    SELECT obs_id, min(target_freq_route) AS target
    FROM priced p JOIN merged_hourly m ON p.phase = m.phase AND code = route_code AND hr = start_hour GROUP BY obs_id
)
SELECT phase, route_code, survey_day, count(*) AS n_departures, count(*) FILTER (headway <= target) AS n_on_target,
    coalesce(sum(headway - target) FILTER (headway > target), 0) AS excess_minutes
FROM departure_ingest JOIN targets USING (obs_id) WHERE target IS NOT NULL GROUP BY ALL
