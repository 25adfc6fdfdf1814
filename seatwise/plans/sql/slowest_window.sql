-- Each stage's four slowest consecutive hours.
-- uses: stats_prepare
WITH hours AS (
    SELECT phase, branch_code, start_hour, avg(oaf) AS headway FROM stats_prepare
    WHERE branch_code <> '' AND start_hour BETWEEN 0 AND 23 AND oaf IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT phase, branch_code, a.start_hour AS tstart, avg(b.headway) AS window_headway
    FROM hours a JOIN hours b USING (phase, branch_code) WHERE b.start_hour - a.start_hour BETWEEN 0 AND 3
    GROUP BY ALL HAVING count(*) = 4
), best AS (
    SELECT *, count(*) OVER per_stage AS n_candidates FROM candidates
    WINDOW per_stage AS (PARTITION BY phase, branch_code)
    QUALIFY window_headway >= max(window_headway) OVER per_stage - 1e-9
)
SELECT phase, branch_code, tstart, tstart + 4 AS tend, window_headway, n_candidates FROM best
QUALIFY row_number() OVER (PARTITION BY phase, branch_code ORDER BY tstart) = 1
