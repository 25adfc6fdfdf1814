-- Written headways against the departure clock.
-- uses: latest_departures
WITH timed AS (
    SELECT obs_id, form_id, lag(obs_id) OVER shift AS previous_obs_id, IF(isfinite(headway), headway, NULL) AS headway,
        date_diff('microsecond', lag(departed_at) OVER shift, departed_at) AS micros
    FROM latest_departures WHERE departed_at IS NOT NULL
    WINDOW shift AS (PARTITION BY form_id ORDER BY departed_at, obs_id)
)
SELECT * EXCLUDE (micros), micros / 6e7 AS clock_gap, IF(headway IS NULL, 'missing', 'mismatch') AS issue
FROM timed WHERE previous_obs_id IS NOT NULL AND (headway IS NULL OR round(abs(headway * 6e7 - micros), 3) > 6e7)
