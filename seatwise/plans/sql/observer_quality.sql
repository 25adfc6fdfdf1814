-- Each observer's scores.
-- uses: departure_ingest
WITH history AS (
    SELECT obs_id, count(DISTINCT [headway]) AS n_headways, min(submitted_at) AS first_sent FROM departures GROUP BY 1
)
SELECT d.observer_id, count(DISTINCT d.form_id) AS n_forms, count(*) AS n_departures, count(a.headway) AS n_accepted,
    avg((a.headway % 5 = 0)::INTEGER) AS share_rounded, count(*) FILTER (n_headways > 1) AS n_corrected,
    count(*) FILTER (first_sent > d.departed_at + INTERVAL 24 HOUR) AS n_late
FROM latest_departures d JOIN history USING (obs_id) LEFT JOIN departure_ingest a USING (obs_id) GROUP BY ALL
