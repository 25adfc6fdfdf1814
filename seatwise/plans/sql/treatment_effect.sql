-- The effect of assignment on a stage's headway, from each stage's own residual.
-- uses: assignment_auditable, departure_ingest
WITH routes AS (
    SELECT 'phase2' AS phase, branch_code, route_code, tstart, tend FROM flat_roster_prepare
    UNION
    SELECT 'phase3', branch_code, route_code, tstart, tend FROM linked_roster_prepare
), counted AS (
    SELECT DISTINCT phase, branch_code, obs_id, headway
    FROM departure_ingest JOIN routes USING (phase, route_code) WHERE tstart <= hr AND hr < tend
), outcomes AS (
    SELECT phase, strata, ("group" = 'Treatment')::INT AS treated, avg(headway) AS outcome
    FROM counted JOIN assignment_auditable USING (phase, branch_code) GROUP BY phase, strata, "group", branch_code
), centred AS (
    SELECT *, treated - avg(treated) OVER stratum AS x, outcome - avg(outcome) OVER stratum AS y
    FROM outcomes WINDOW stratum AS (PARTITION BY phase, strata) QUALIFY x <> 0
), scopes AS (
    SELECT unnest(['phase2', 'phase3', 'pooled']) AS scope
), fitted AS (
    SELECT *, sum(x * y) OVER (PARTITION BY scope) / sum(x * x) OVER (PARTITION BY scope) AS slope
    FROM scopes LEFT JOIN centred ON scope IN (phase, 'pooled')
)
SELECT scope, count(DISTINCT (phase, strata)) FILTER (x IS NOT NULL) AS n_strata,
    count(*) FILTER (treated = 1) AS n_treatment, count(*) FILTER (treated = 0) AS n_control,
    avg(outcome) FILTER (treated = 0) AS control_mean, max(slope) AS effect,
    sqrt(count(x) / nullif(greatest(count(x) - n_strata - 1, 0), 0) * sum(pow(x * (y - slope * x), 2))) / sum(x * x)
        AS std_error
FROM fitted GROUP BY scope
