-- Headway figures per route and hour.
-- uses: departure_ingest
WITH named AS (
    SELECT phase, route_code, min(COLUMNS(['park_name', 'stage', 'route_name'])) FROM departure_ingest GROUP BY ALL
), figures AS (
    SELECT phase, route_code, hr, count(*) AS n, avg(headway) AS mean, quantile_cont(headway, 0.25) AS p25,
        quantile_cont(headway, 0.5) AS p50, quantile_cont(headway, 0.75) AS p75
    FROM departure_ingest GROUP BY ALL
)
SELECT phase, park_name, stage, route_code, route_name, hr, n, mean, p75 - p25 AS iqr, p25, p50, p75
FROM figures JOIN named USING (phase, route_code)
