-- The priced routes whose target depends on weighting.
-- uses: target_headway
WITH weighted AS (
    SELECT [phase, park_name, branch_code, stage, strata, route_code, route_name] AS labels, tstart, tend,
        sum(n_obs * oaf) / sum(n_obs) AS weighted_headway
    FROM priceable_hours WHERE oaf IS NOT NULL AND n_obs > 0 GROUP BY ALL
)
SELECT t.* EXCLUDE (overridden, target_freq_route), weighted_headway,
    round_even(round(weighted_headway / 2 / 5, 9), 0) * 5 AS weighted_target
FROM target_headway t
LEFT JOIN weighted w ON labels = [phase, park_name, branch_code, stage, strata, route_code, route_name]
    AND t.tstart = w.tstart AND t.tend = w.tend
WHERE weighted_target IS DISTINCT FROM computed_target
