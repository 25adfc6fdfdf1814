-- The accepted departures.
-- uses: latest_departures
SELECT obs_id, form_id, observer_id, phase, park_name, stage, route_code, route_name, departed_at,
    departed_at::DATE AS survey_day, hr, headway
FROM latest_departures
WHERE route_code IS NOT NULL AND departed_at IS NOT NULL AND hr BETWEEN 0 AND 23 AND isfinite(headway) AND headway >= 0
