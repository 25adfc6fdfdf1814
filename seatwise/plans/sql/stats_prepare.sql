-- The hourly statistics ready for pricing.
SELECT phase, park_name, regexp_extract(stage, '^(-*[0-9]+):', 1) AS branch_code, stage, route_code, route_name,
    hr AS start_hour, n AS n_obs,
    IF(isfinite(mean), mean, NULL) AS oaf, IF(isfinite(iqr), iqr, NULL) AS iqr_oaf,
    IF(isfinite(p25), p25, NULL) AS p25_oaf, IF(isfinite(p50), p50, NULL) AS p50_oaf,
    IF(isfinite(p75), p75, NULL) AS p75_oaf
FROM hourly_stats s
WHERE phase <> 'phase2' OR stage IS NOT NULL AND (
    NOT EXISTS (FROM stage_exceptions e WHERE e.stage = s.stage)
    OR EXISTS (FROM stage_exceptions e WHERE e.stage = s.stage AND e.route_code = s.route_code)
)
