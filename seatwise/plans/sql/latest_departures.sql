-- Each departure's last submitted version.
FROM departures QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY submitted_at DESC) = 1
