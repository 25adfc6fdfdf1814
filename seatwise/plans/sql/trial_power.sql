-- The variance between days and between stages, and what they allow a wave to detect.
-- uses: subsidy_hour_departures
WITH days AS (
    SELECT phase, branch_code, strata, "group", avg(headway) AS daily,
        avg(avg(headway)) OVER (PARTITION BY phase, branch_code) AS level
    FROM subsidy_hour_departures GROUP BY phase, branch_code, strata, "group", survey_day
), stages AS (
    SELECT phase, strata, "group", level, count(*) AS n_days, sum(pow(daily - level, 2)) AS squares,
        level - avg(level) OVER (PARTITION BY phase, strata, "group") AS deviation
    FROM days GROUP BY phase, branch_code, strata, "group", level
), parts AS (
    SELECT scope, count(level) AS n_stages, avg(level) AS mean_headway,
        sum(squares) / nullif(sum(n_days) - n_stages, 0) AS day_variance,
        sum(pow(deviation, 2)) / nullif(n_stages - count(DISTINCT (phase, strata, "group")), 0)
            - day_variance * avg(1 / n_days) AS excess
    FROM (SELECT unnest(['phase2', 'phase3', 'pooled']) AS scope) LEFT JOIN stages ON scope IN (phase, 'pooled')
    GROUP BY scope
)
SELECT scope, survey_days, n_stages, mean_headway, day_variance, IF(excess < 0, 0, excess) AS stage_variance,
    5.6 * sqrt((stage_variance + day_variance / survey_days) / n_stages) AS detectable_effect,
    ceil(n_stages * pow(10 * detectable_effect / nullif(mean_headway, 0), 2) - 1e-9)::BIGINT AS stages_needed
FROM (SELECT *, unnest([1, 2, 4, 7, 14, 28]) AS survey_days FROM parts)
