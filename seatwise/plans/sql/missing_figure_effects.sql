-- Summaries that a missing figure voids, and those that skip it.
-- uses: stats_prepare
SELECT phase, route_code, IF(count(oaf) = count(*), avg(oaf), NULL) AS mean_if_complete, avg(oaf) AS mean_of_known,
    IF(count(p75_oaf) = count(*), max(p75_oaf), NULL) AS top_p75_if_complete, max(p75_oaf) AS top_p75_of_known
FROM stats_prepare GROUP BY ALL
