-- The announced groups, and those of the stages that joined later.
-- uses: assignment_auditable, edited_stage_units
WITH newcomers AS (
    SELECT *, count(*) OVER (PARTITION BY strata) AS members,
        row_number() OVER (PARTITION BY strata ORDER BY md5('4982393|unit|phase2|' || branch_code)) AS draw_rank,
        md5(concat_ws('|', '4982393|coin|phase2', strata))[1] <= '7' AS heads
    FROM edited_stage_units ANTI JOIN assignment_auditable USING (phase, branch_code)
)
SELECT branch_code, strata, 1 AS batch, "group" FROM assignment_auditable WHERE phase = 'phase2'
UNION ALL
SELECT branch_code, strata, 2, IF(draw_rank <= members // 2 + IF(heads, members % 2, 0), 'Treatment', 'Control')
FROM newcomers
