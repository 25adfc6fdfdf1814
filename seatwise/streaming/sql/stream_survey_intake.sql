-- The intake figures once all versions have arrived.
SELECT phase, date_trunc('hour', submitted_at) AS hour_start, count(*) AS n_rows,
    count(DISTINCT (obs_id, submitted_at)) AS n_versions, count(DISTINCT form_id) AS n_forms,
    count(DISTINCT (obs_id, submitted_at)) FILTER (submitted_at > departed_at + INTERVAL 24 HOUR) AS n_late
FROM departures GROUP BY ALL
