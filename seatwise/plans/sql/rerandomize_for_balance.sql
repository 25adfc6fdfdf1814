-- The first balanced one of fifty draws, or else the best.
-- uses: stage_baseline
WITH drawn AS (
    SELECT *, count(*) OVER (PARTITION BY attempt, phase, strata) AS members,
        row_number() OVER (
            PARTITION BY attempt, phase, strata
            ORDER BY md5(concat_ws('|', 4982391 + attempt, 'unit', phase, branch_code)), branch_code
        ) AS draw_rank,
        md5(concat_ws('|', 4982391 + attempt, 'coin', phase, strata))[1] <= '7' AS heads
    FROM (SELECT *, unnest(range(1, 51))::INTEGER AS attempt FROM stage_baseline)
), assigned AS (
    SELECT *, draw_rank <= members // 2 + IF(heads, members % 2, 0) AS treated FROM drawn
), gaps AS (
    SELECT phase, attempt, measure, count(*) AS units, (avg(x) FILTER (treated) - avg(x) FILTER (NOT treated))
        / nullif(sqrt((var_samp(x) FILTER (treated) + var_samp(x) FILTER (NOT treated)) / 2), 0) AS std_diff
    FROM assigned UNPIVOT INCLUDE NULLS (x FOR measure IN (headway, fare, seats)) GROUP BY ALL
), scored AS (
    SELECT phase, attempt, coalesce(max(abs(std_diff)), 0) AS imbalance, imbalance <= 2 / sqrt(max(units)) AS balanced
    FROM gaps GROUP BY phase, attempt
), chosen AS (
    SELECT phase, coalesce(min(attempt) FILTER (balanced), min(attempt) FILTER (imbalance <= best + 1e-9)) AS attempt
    FROM (SELECT *, min(imbalance) OVER (PARTITION BY phase) AS best FROM scored) GROUP BY phase
)
SELECT phase, branch_code, strata, IF(treated, 'Treatment', 'Control') AS "group", attempt, imbalance, balanced
FROM assigned JOIN chosen USING (phase, attempt) JOIN scored USING (phase, attempt)
