-- The groups of both priced waves.
-- uses: assignment_auditable
SELECT u.*, stratum_size, "group" FROM stage_units u JOIN assignment_auditable USING (phase, branch_code)
