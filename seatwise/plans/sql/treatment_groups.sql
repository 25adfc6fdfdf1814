-- The groups of all three phases.
-- uses: pilot_randomize, assignment_auditable
SELECT 'phase1' AS phase, stage AS unit, stratum, "group" FROM pilot_randomize
UNION ALL
SELECT phase, branch_code, strata, "group" FROM assignment_auditable
