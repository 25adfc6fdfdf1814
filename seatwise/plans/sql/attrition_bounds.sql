-- Each group's unobserved stages, and the difference in headway after trimming to equal shares from either end.
-- uses: subsidy_hour_departures
WITH units AS (
    SELECT unnest([phase, 'pooled']) AS scope, a."group", avg(headway) AS outcome
    FROM assignment_auditable a LEFT JOIN subsidy_hour_departures USING (phase, branch_code)
    GROUP BY phase, branch_code, a."group"
), arms AS (
    SELECT scope, "group", count(*) AS n, count(*) - count(outcome) AS lost, avg(outcome) AS mean,
        list(outcome ORDER BY outcome) FILTER (outcome IS NOT NULL) AS rising,
        nullif(count(*) * min(count(outcome) / count(*)) OVER (PARTITION BY scope), 0) AS k
    FROM units GROUP BY scope, "group"
), trimmed AS (
    SELECT *, list_sum(list_transform(rising, lambda y, i: y * least(greatest(k - i + 1, 0), 1))) / k AS low,
        list_sum(list_transform(list_reverse(rising), lambda y, i: y * least(greatest(k - i + 1, 0), 1))) / k AS high
    FROM arms
)
SELECT s.scope, coalesce(t.n, 0) AS n_treatment, coalesce(c.n, 0) AS n_control, coalesce(t.lost, 0) AS lost_treatment,
    coalesce(c.lost, 0) AS lost_control, t.mean - c.mean AS difference, t.low - c.high AS effect_low,
    t.high - c.low AS effect_high
FROM (SELECT unnest(['phase2', 'phase3', 'pooled']) AS scope) s
LEFT JOIN trimmed t ON t.scope = s.scope AND t."group" = 'Treatment'
LEFT JOIN trimmed c ON c.scope = s.scope AND c."group" = 'Control'
