-- Stages enrolled in both waves.
-- uses: assignment_auditable
WITH members AS (
    SELECT phase, branch_code, "group", unnest(string_split(branch_code, '_and_')) AS member
    FROM stage_strata LEFT JOIN assignment_auditable USING (phase, branch_code)
)
SELECT DISTINCT a.branch_code AS phase2_code, b.branch_code AS phase3_code, a."group" AS phase2_group,
    b."group" AS phase3_group, a."group" <> b."group" AS switched
FROM members a JOIN members b USING (member) WHERE a.phase = 'phase2' AND b.phase = 'phase3' AND member <> ''
