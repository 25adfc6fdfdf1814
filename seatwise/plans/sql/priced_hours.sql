-- Pooled headways, target and seats per priced route and hour.
-- uses: priceable_hours
WITH pooled AS (
    SELECT phase, park_name, branch_code, stage, strata, route_code, route_name, tstart, tend, start_hour,
        IF(count(h.oaf) = count(*), avg(h.oaf), NULL) AS oaf,
        IF(count(h.p75_oaf) = count(*), avg(h.p75_oaf), NULL) AS p75_oaf,
        max(route_fare) AS max_route_fare
    FROM priceable_hours h GROUP BY ALL
), means AS (
    SELECT *, avg(oaf) OVER (
        PARTITION BY phase, park_name, branch_code, stage, strata, route_code, route_name, tstart, tend
    ) AS mean_headway
    FROM pooled
), hand_set AS (
    SELECT route_code AS code, min(target_freq) AS hand_target FROM target_overrides
    WHERE isfinite(target_freq) GROUP BY 1 HAVING count(DISTINCT target_freq) = 1
)
SELECT means.*,
    round_even(round(mean_headway / 2 / 5, 9), 0) * 5 AS computed_target,
    phase <> 'phase2' AND hand_target IS NOT NULL AS overridden,
    IF(overridden, hand_target, computed_target) AS target_freq_route,
    (p75_oaf - target_freq_route) * (14 / nullif(p75_oaf, 0)) AS calculated_payments
FROM means LEFT JOIN hand_set ON code = route_code
