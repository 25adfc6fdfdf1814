-- The effect of assignment with the baseline headway as a covariate, from each stage's own residual.
-- uses: subsidy_hour_departures, stage_baseline
WITH units AS (
    SELECT phase, d.strata, ("group" = 'Treatment')::INT AS treated, s.headway AS baseline, avg(d.headway) AS outcome
    FROM subsidy_hour_departures d JOIN stage_baseline s USING (phase, branch_code)
    WHERE isfinite(s.headway) GROUP BY phase, d.strata, "group", branch_code, s.headway
), centred AS (
    SELECT *, treated - avg(treated) OVER stratum AS t, baseline - avg(baseline) OVER stratum AS b,
        outcome - avg(outcome) OVER stratum AS y
    FROM units WINDOW stratum AS (PARTITION BY phase, strata) QUALIFY t <> 0
), purged AS (
    SELECT *, t - b * regr_slope(t, b) OVER whole AS x, regr_slope(y, t) OVER whole AS plain
    FROM (SELECT unnest(['phase2', 'phase3', 'pooled']) AS scope) LEFT JOIN centred ON scope IN (phase, 'pooled')
    WINDOW whole AS (PARTITION BY scope)
), fitted AS (
    SELECT *,
        IF(sum(b * b) OVER whole > 1e-9 AND sum(x * x) OVER whole > 1e-9, regr_slope(y, x) OVER whole, NULL) AS fit
    FROM purged WINDOW whole AS (PARTITION BY scope)
), sloped AS (
    SELECT *, regr_slope(y - fit * t, b) OVER (PARTITION BY scope) AS slope FROM fitted
)
SELECT scope, count(DISTINCT (phase, strata)) FILTER (t IS NOT NULL) AS n_strata,
    count(*) FILTER (treated = 1) AS n_treatment, count(*) FILTER (treated = 0) AS n_control,
    avg(outcome) FILTER (treated = 0) AS control_mean, max(fit) AS effect,
    sqrt(count(t) / nullif(greatest(count(t) - n_strata - 2, 0), 0) * sum(pow(x * (y - fit * t - slope * b), 2)))
        / sum(x * x) AS std_error,
    effect - 1.96 * std_error AS ci_low, effect + 1.96 * std_error AS ci_high, max(slope) AS baseline_slope,
    max(plain) AS unadjusted_effect,
    sqrt(count(t) / nullif(greatest(count(t) - n_strata - 1, 0), 0) * sum(pow(t * (y - plain * t), 2))) / sum(t * t)
        AS unadjusted_std_error
FROM sloped GROUP BY scope
