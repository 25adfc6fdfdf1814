-- The assignment under the published seed.
-- uses: stage_units
WITH ranked AS (
    SELECT phase, branch_code, strata, count(*) OVER (PARTITION BY phase, strata) AS stratum_size,
        md5('4982392|unit|' || phase || '|' || branch_code) AS draw,
        row_number() OVER (PARTITION BY phase, strata ORDER BY draw, branch_code) AS draw_rank
    FROM stage_units
)
SELECT *,
    stratum_size // 2
        + IF(md5('4982392|coin|' || phase || coalesce('|' || strata, ''))[1] <= '7', stratum_size % 2, 0) AS quota,
    IF(draw_rank <= quota, 'Treatment', 'Control') AS "group"
FROM ranked
