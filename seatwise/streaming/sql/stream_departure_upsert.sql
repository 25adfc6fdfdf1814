-- The current departures once all versions have arrived.
-- uses: latest_departures
SELECT obs_id, form_id, phase, route_code, departed_at, hr, headway, submitted_at, first_submitted_at, n_versions
FROM latest_departures JOIN (
    SELECT obs_id, min(submitted_at) AS first_submitted_at, count(DISTINCT submitted_at) AS n_versions
    FROM departures GROUP BY obs_id
) USING (obs_id)
